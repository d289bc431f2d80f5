SELECT ts_us // 5000000 AS time_bucket, stock, count(*) AS tick_count, avg(price) AS avg_price
FROM valid_ticks
GROUP BY ALL
