WITH prices AS (
    SELECT stock, floor(ts_us / 1800e6)::BIGINT AS bucket, avg(price) AS price FROM valid_ticks GROUP BY ALL
),
changes AS (
    SELECT later.stock, later.bucket, later.price - earlier.price AS change
    FROM prices AS later JOIN prices AS earlier ON earlier.stock = later.stock AND earlier.bucket = later.bucket - 1
)
SELECT stock_a, stock_b, lag_buckets, count(*) AS rows_used,
       if(least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-9,
          round(corr(a.change, b.change), 4) + 0, NULL) AS correlation
FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS lag_buckets FROM watched_pairs)
JOIN changes AS a ON a.stock = stock_a
JOIN changes AS b ON b.stock = stock_b AND b.bucket = a.bucket + lag_buckets
GROUP BY ALL
HAVING count(*) >= 5
