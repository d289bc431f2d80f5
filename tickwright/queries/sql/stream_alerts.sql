WITH judged AS (
    SELECT *, round((avg(exact) OVER so_far)::DECIMAL(38, 11), 4) AS mean,
           round(coalesce(stddev_samp(price) OVER so_far, 0)::DECIMAL(38, 11), 4) AS std,
           if(std > 0, round(((quoted - mean) / std)::DECIMAL(38, 11), 4), 0) AS z,
           min(price) OVER earlier AS low, max(price) OVER earlier AS high
    FROM feed_ticks
    WINDOW so_far AS (PARTITION BY stock ORDER BY seq),
           earlier AS (PARTITION BY stock ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq AS msg_offset, alert, stock, price
FROM (SELECT *, unnest([if(price > high, 'SESSION_HIGH', NULL), if(price < low, 'SESSION_LOW', NULL),
                        if(abs(z) > 2, 'ANOMALY', NULL)]) AS alert
      FROM judged)
WHERE alert IS NOT NULL
