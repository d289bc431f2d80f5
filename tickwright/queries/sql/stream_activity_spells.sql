WITH gaps AS (
    SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY stock ORDER BY ts_us, seq) AS silence FROM valid_ticks
)
SELECT stock, min(ts_us) AS start_ts_us, max(ts_us) AS end_ts_us, count(*) AS tick_count,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY stock ORDER BY ts_us, seq) AS spell
      FROM gaps)
GROUP BY stock, spell
