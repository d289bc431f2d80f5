WITH daily AS (
    SELECT trade_date, stock, round(avg(exact)::DECIMAL(38, 11), 4) AS mean,
           round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS std,
           if(mean > 0, round((100 * std / mean)::DECIMAL(38, 11), 4), 0)::DOUBLE AS cv
    FROM valid_ticks
    GROUP BY trade_date, stock
)
SELECT *, lag(cv_rank) OVER (PARTITION BY stock ORDER BY trade_date) AS previous_rank
FROM (SELECT trade_date, stock, cv, rank() OVER (PARTITION BY trade_date ORDER BY cv DESC) AS cv_rank FROM daily)
