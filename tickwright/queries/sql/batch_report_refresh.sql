WITH editions AS (
    SELECT run_date, stock, sum(count(*)) OVER (PARTITION BY run_date) AS total, count(*) AS n,
           round(avg(exact)::DECIMAL(38, 11), 4) AS middle,
           round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS deviation,
           min(quoted) AS low, max(quoted) AS high, last(quoted ORDER BY ts_us, seq) AS latest
    FROM (SELECT DISTINCT trade_date AS run_date FROM valid_ticks) JOIN valid_ticks ON trade_date <= run_date
    GROUP BY run_date, stock
)
SELECT run_date, stock, total::BIGINT AS total_rows, n AS count, middle::DOUBLE AS mean, deviation::DOUBLE AS std,
       low::DOUBLE AS min, high::DOUBLE AS max, latest::DOUBLE AS current_price,
       CASE WHEN latest > middle + 2 * deviation THEN 'BREAKOUT_UP'
            WHEN latest < middle - 2 * deviation THEN 'BREAKOUT_DOWN' ELSE 'WITHIN_BANDS' END AS signal
FROM editions
WHERE total >= 5
