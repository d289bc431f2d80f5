WITH both_sides AS (
    SELECT stock, quoted::DOUBLE AS price, stored_us AS ts_us, 1 AS sent, 0 AS kept FROM feed_ticks
    UNION ALL
    SELECT stock, price, ts_us, 0, 1 FROM valid_ticks
)
SELECT stock, sum(least(f, h))::BIGINT AS matched, sum(greatest(f - h, 0))::BIGINT AS only_in_feed,
       sum(greatest(h - f, 0))::BIGINT AS only_in_history
FROM (SELECT stock, sum(sent) AS f, sum(kept) AS h
      FROM both_sides
      WHERE ts_us BETWEEN (SELECT epoch_us(min(broker_ts)) FROM tick_messages)
                      AND (SELECT max(ts_us) FROM valid_ticks)
      GROUP BY stock, price, ts_us)
GROUP BY stock
