SELECT stock, ts_us // 5000000 AS time_bucket, count(*) AS tick_count, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM feed_ticks
GROUP BY ALL
