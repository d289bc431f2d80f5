WITH buckets AS (
    SELECT stock, ts_us // 300000000 AS source_bucket, count(*) AS size, avg(price) AS price
    FROM valid_ticks
    GROUP BY ALL
),
slots AS (
    SELECT stock, time_bucket
    FROM (SELECT stock, min(source_bucket) AS opening, max(source_bucket) AS closing FROM buckets GROUP BY stock)
    JOIN (SELECT DISTINCT source_bucket AS time_bucket FROM buckets) ON time_bucket BETWEEN opening AND closing
)
SELECT slots.stock, time_bucket, if(source_bucket = time_bucket, size, 0) AS tick_count, source_bucket, price
FROM slots ASOF JOIN buckets ON slots.stock = buckets.stock AND time_bucket >= source_bucket
