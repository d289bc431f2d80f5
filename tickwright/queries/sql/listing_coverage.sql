WITH traded AS (
    SELECT stock, count(*) AS n, last(price ORDER BY ts_us, seq) AS latest FROM valid_ticks GROUP BY stock
),
stocks AS (
    SELECT *, translate(trim(stock, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
           CASE WHEN listed IS NULL THEN 'UNLISTED' WHEN n IS NULL THEN 'SILENT' ELSE 'ACTIVE' END AS status
    FROM traded FULL JOIN (SELECT *, true AS listed FROM listings) USING (stock)
)
SELECT stock, status, coalesce(n, 0) AS tick_count, latest AS current_price,
       CASE WHEN status <> 'ACTIVE' OR isfinite(start_price) IS NOT TRUE THEN NULL
            WHEN start_price <= 0 THEN 0
            ELSE round((100 * (latest - start_price) / start_price)::DECIMAL(38, 10), 4) END::DOUBLE AS pct_change,
       (SELECT min(other.stock) FROM stocks AS other
        WHERE stocks.status = 'UNLISTED' AND other.listed AND other.plain = stocks.plain) AS likely_listing
FROM stocks
