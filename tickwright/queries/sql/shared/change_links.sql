-- The correlation of hourly price changes of watched pairs with 20 or more common hours.
WITH changes AS (
    SELECT later.stock, later.hour_bucket, later.price - earlier.price AS change
    FROM hourly_prices AS later
    JOIN hourly_prices AS earlier ON earlier.stock = later.stock AND earlier.hour_bucket = later.hour_bucket - 1
)
SELECT stock_a, stock_b, corr(a.change, b.change) AS r
FROM watched_pairs
JOIN changes AS a ON a.stock = stock_a
JOIN changes AS b ON b.stock = stock_b AND b.hour_bucket = a.hour_bucket
GROUP BY ALL
HAVING count(*) >= 20 AND least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-9
