SELECT stock, count(*) AS tick_count, count(*) FILTER (lateness > 0) AS late_ticks,
       max(lateness) AS max_lateness_us,
       last(price ORDER BY seq) AS arrived_price, last(price ORDER BY ts_us, seq) AS latest_price,
       arrived_price <> latest_price AS prices_differ
FROM (SELECT *, max(ts_us) OVER (PARTITION BY stock ORDER BY seq) - ts_us AS lateness FROM valid_ticks)
GROUP BY stock
