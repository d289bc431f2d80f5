SELECT stock, (floor(ts_us / 300e6)::BIGINT - back) * 300000000 AS span_start_us, count(*) AS tick_count,
       round(avg(exact)::DECIMAL(38, 11), 4)::DOUBLE AS avg_price,
       round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4)::DOUBLE AS volatility,
       min(quoted)::DOUBLE AS min_price, max(quoted)::DOUBLE AS max_price
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM valid_ticks)
GROUP BY stock, span_start_us
