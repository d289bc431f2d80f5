SELECT stock, count(*) AS raw_rows, count(*) FILTER (isfinite(price) AND ts IS NOT NULL) AS tick_count,
       (SELECT count(*) FROM valid_ticks) AS total_ticks,
       tick_count >= 5 AS trend_ready, tick_count >= 10 AS forecast_ready
FROM ticks
WHERE stock <> ''
GROUP BY stock
