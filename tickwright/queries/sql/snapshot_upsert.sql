WITH both_sources AS (
    SELECT stock, price, exact, quoted, false AS streamed, ts_us, seq FROM valid_ticks
    UNION ALL
    SELECT stock, price, exact, quoted, true, 0, seq
    FROM feed_ticks
    WHERE coalesce(broker_us > (SELECT max(ts_us) FROM valid_ticks), true)
)
SELECT stock, count(*) AS total_ticks, round(avg(exact)::DECIMAL(38, 11), 4)::DOUBLE AS avg_price,
       round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4)::DOUBLE AS volatility,
       min(quoted)::DOUBLE AS min_price, max(quoted)::DOUBLE AS max_price,
       last(quoted ORDER BY streamed, ts_us, seq)::DOUBLE AS current_price,
       CASE WHEN bool_and(streamed) THEN 'INSERTED' WHEN bool_or(streamed) THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS change_kind
FROM both_sources
GROUP BY stock
