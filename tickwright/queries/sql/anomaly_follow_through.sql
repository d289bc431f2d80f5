SELECT stock, if(z > 0, 'HIGH', 'LOW') AS side, count(*) AS anomaly_count,
       count(*) FILTER (if(z > 0, later < price, later > price)) AS reverted,
       count(*) FILTER (if(z > 0, later > price, later < price)) AS continued,
       count(*) FILTER (later = price) AS unchanged, count(*) FILTER (later IS NULL) AS unresolved
FROM (SELECT *, lead(price, 5) OVER (PARTITION BY stock ORDER BY x) AS later FROM running_stats)
WHERE abs(z) > 2
GROUP BY stock, side
