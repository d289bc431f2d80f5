SELECT stock, floor(ts_us / 3600e6)::BIGINT AS hour_bucket, avg(price) AS price
FROM valid_ticks
GROUP BY ALL
