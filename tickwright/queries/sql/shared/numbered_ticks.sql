-- Valid ticks with their position x among the n ticks of their stock.
SELECT *, row_number() OVER (PARTITION BY stock ORDER BY ts_us, seq) - 1 AS x,
       count(*) OVER (PARTITION BY stock) AS n
FROM valid_ticks
