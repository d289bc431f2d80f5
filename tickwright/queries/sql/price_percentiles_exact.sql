SELECT stock, n AS tick_count, prices[ceil(0.25 * n)::INT] AS p25, prices[ceil(0.5 * n)::INT] AS p50,
       prices[ceil(0.75 * n)::INT] AS p75, prices[ceil(0.95 * n)::INT] AS p95
FROM (SELECT stock, count(*) AS n, list(price ORDER BY price) AS prices FROM valid_ticks GROUP BY stock)
