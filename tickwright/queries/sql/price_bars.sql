SELECT width_seconds, stock, ts_us // (width_seconds * 1000000::BIGINT) AS time_bucket,
       first(price ORDER BY ts_us, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts_us, seq) AS close_price, avg(price) AS avg_price, count(*) AS tick_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_seconds FROM valid_ticks)
GROUP BY ALL
