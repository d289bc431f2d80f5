WITH states AS (
    SELECT stock, floor(ts_us / 3600e6)::BIGINT AS since, x, z, quoted - mean AS momentum
    FROM running_stats
    QUALIFY x = max(x) OVER (PARTITION BY stock, since)
)
SELECT hour_bucket, sum(x + 1)::BIGINT AS total_messages, count(*) AS active_stocks,
       count(*) FILTER (abs(z) > 2) AS anomaly_count, count(*) FILTER (momentum > 1) AS uptrend_count,
       count(*) FILTER (momentum < -1) AS downtrend_count
FROM (FROM (SELECT DISTINCT since AS hour_bucket FROM states) JOIN states ON since <= hour_bucket
      QUALIFY since = max(since) OVER (PARTITION BY hour_bucket, stock))
GROUP BY hour_bucket
