-- Each stock's rounded statistics and signals over the topic, in arrival order.
SELECT stock, count(*) AS n, min(quoted) AS low, max(quoted) AS high, max(seq) AS last_offset,
       round(avg(exact)::DECIMAL(38, 11), 4) AS mean,
       round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS std,
       last(quoted ORDER BY seq) AS latest,
       latest - mean AS momentum,
       if(std > 0, round((momentum / std)::DECIMAL(38, 11), 4), 0) AS z,
       CASE WHEN momentum > 1 THEN 'UPTREND' WHEN momentum < -1 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
FROM feed_ticks
GROUP BY stock
