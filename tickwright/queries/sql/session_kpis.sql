WITH snapshots AS (
    SELECT session_id, stock, count(*) AS n,
           round(avg(exact)::DECIMAL(38, 11), 4) AS mean,
           round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS std,
           if(std > 0, round(((last(quoted ORDER BY seq) - mean) / std)::DECIMAL(38, 11), 4), 0) AS z
    FROM feed_ticks
    JOIN stream_sessions
      ON epoch_us(started_at) <= broker_us AND (stopped_at IS NULL OR broker_us < epoch_us(stopped_at))
    GROUP BY session_id, stock
),
uptimes AS (
    SELECT session_id,
           epoch_us(coalesce(stopped_at, (SELECT max(broker_ts) FROM tick_messages))) - epoch_us(started_at) AS up_us
    FROM stream_sessions
)
SELECT session_id, coalesce(sum(n), 0)::BIGINT AS total_messages, count(stock) AS active_stocks,
       count(*) FILTER (abs(z) > 2) AS anomaly_count, greatest(round(up_us / 1e6), 0)::BIGINT AS uptime_seconds
FROM uptimes LEFT JOIN snapshots USING (session_id)
GROUP BY session_id, up_us
