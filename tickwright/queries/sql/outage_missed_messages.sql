SELECT outage_start_us, stock, count(*) AS missed_ticks, min(seq) AS first_offset, max(seq) AS last_offset
FROM (SELECT stock, seq,
             coalesce((SELECT max(epoch_us(stopped_at)) FROM stream_sessions
                       WHERE epoch_us(stopped_at) <= broker_us), 0) AS outage_start_us
      FROM feed_ticks
      WHERE NOT EXISTS (FROM stream_sessions
                        WHERE epoch_us(started_at) <= broker_us
                          AND (stopped_at IS NULL OR broker_us < epoch_us(stopped_at))))
GROUP BY ALL
