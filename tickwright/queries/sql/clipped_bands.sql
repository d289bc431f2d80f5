WITH RECURSIVE steps AS (
    SELECT stock, 0 AS step, count(*) AS size, list(price) AS prices,
           avg(price) AS mean, coalesce(stddev_samp(price), 0) AS std
    FROM valid_ticks
    GROUP BY stock
    UNION ALL
    SELECT stock, step + 1, size, kept, list_avg(kept), coalesce(list_stddev_samp(kept), 0)
    FROM (SELECT *, [p FOR p IN prices IF abs(p - mean) <= 3 * std + 1e-6] AS kept FROM steps)
    WHERE len(kept) < len(prices)
)
SELECT stock, len(prices) AS kept_ticks, size - len(prices) AS removed_ticks, step AS rounds,
       mean - 2 * std AS lower_band, mean AS middle_band, mean + 2 * std AS upper_band
FROM steps
QUALIFY step = max(step) OVER (PARTITION BY stock)
