SELECT minute_bucket, message_count, message_count - coalesce(len(delays), 0) AS rejected_count,
       delays[ceil(0.5 * len(delays))::INT] AS p50_delay_us,
       delays[ceil(0.95 * len(delays))::INT] AS p95_delay_us,
       delays[-1] AS max_delay_us
FROM (SELECT floor(epoch_us(broker_ts) / 60e6)::BIGINT AS minute_bucket, count(*) AS message_count,
             list_sort(list(broker_us - ts_us) FILTER (seq IS NOT NULL)) AS delays
      FROM tick_messages LEFT JOIN feed_ticks ON seq = msg_offset
      GROUP BY ALL)
