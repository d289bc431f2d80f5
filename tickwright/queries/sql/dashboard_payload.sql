WITH batch AS (SELECT count(*) AS size, count(DISTINCT stock) AS stocks FROM valid_ticks HAVING size >= 5)
SELECT coalesce(sum(n), 0)::BIGINT AS total_messages, count(*) AS active_stocks,
       count(*) FILTER (abs(z) > 2) AS anomaly_count,
       (SELECT coalesce(round((epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))) / 1e6), 0)::BIGINT
        FROM tick_messages) AS uptime_seconds,
       if(EXISTS (FROM batch), 'ready', 'no_batch_data') AS batch_status,
       (SELECT size FROM batch) AS batch_total_rows, (SELECT stocks FROM batch) AS batch_stocks
FROM feed_stats
