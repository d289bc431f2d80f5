WITH numbered AS (
    SELECT stock, price, price::DECIMAL(24, 9) AS exact, count(*) OVER () AS total_rows,
           row_number() OVER (PARTITION BY stock ORDER BY ts_us, price) - 1 AS x,
           count(*) OVER (PARTITION BY stock) AS n
    FROM judged_lines
    WHERE accepted
),
figures AS (
    SELECT stock, total_rows, n, avg(exact) AS exact_mean, stddev_pop(price) AS sd,
           round(exact_mean::DECIMAL(38, 11), 4) AS middle,
           round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS deviation,
           round(last(exact ORDER BY x), 4) AS latest, regr_slope(price, x) AS slope,
           if(n >= 5, round((regr_slope(price, x) FILTER (x >= n - 20))::DECIMAL(38, 12), 6), 0) AS recent_slope
    FROM numbered
    GROUP BY stock, total_rows, n
)
SELECT stock, total_rows, n AS count, middle::DOUBLE AS mean, deviation::DOUBLE AS std,
       latest::DOUBLE AS current_price,
       CASE WHEN latest > middle + 2 * deviation THEN 'BREAKOUT_UP'
            WHEN latest < middle - 2 * deviation THEN 'BREAKOUT_DOWN' ELSE 'WITHIN_BANDS' END AS signal,
       if(n >= 10, round(exact_mean + slope * sd / (sd + 0.01) * (n + 1) / 2, 4), 0) AS predicted_next,
       CASE WHEN recent_slope > 0.05 THEN 'UPTREND' WHEN recent_slope < -0.05 THEN 'DOWNTREND'
            ELSE 'SIDEWAYS' END AS trend
FROM figures
WHERE total_rows >= 5
