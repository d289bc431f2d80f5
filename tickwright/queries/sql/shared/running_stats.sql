-- Every tick with the statistics of its stock up to and including it, and the records before it.
SELECT *, round((avg(exact) OVER so_far)::DECIMAL(38, 11), 4) AS mean,
       round(coalesce(stddev_samp(price) OVER so_far, 0)::DECIMAL(38, 11), 4) AS std,
       if(std > 0, round(((quoted - mean) / std)::DECIMAL(38, 11), 4), 0) AS z,
       min(price) OVER earlier AS low, max(price) OVER earlier AS high
FROM numbered_ticks
WINDOW so_far AS (PARTITION BY stock ORDER BY x),
       earlier AS (PARTITION BY stock ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
