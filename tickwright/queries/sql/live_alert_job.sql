WITH seen AS (
    SELECT session_id, feed_ticks.*, floor(broker_us / 86400e6) AS day
    FROM feed_ticks
    JOIN stream_sessions ON epoch_us(started_at) <= broker_us AND coalesce(broker_us < epoch_us(stopped_at), true)
), reports AS (
    SELECT days.day, stock, round(avg(exact)::DECIMAL(38, 11), 4) AS middle,
           round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS deviation
    FROM (SELECT DISTINCT day FROM seen) AS days
    JOIN (SELECT DISTINCT * EXCLUDE (session_id) FROM seen) AS history ON history.day < days.day
    GROUP BY days.day, stock
    QUALIFY sum(count(*)) OVER (PARTITION BY days.day) >= 5
), judged AS (
    SELECT *, round((avg(exact) OVER so_far)::DECIMAL(38, 11), 4) AS mean,
           round(coalesce(stddev_samp(price) OVER so_far, 0)::DECIMAL(38, 11), 4) AS std,
           if(std > 0, round(((quoted - mean) / std)::DECIMAL(38, 11), 4), 0) AS z,
           min(price) OVER earlier AS low, max(price) OVER earlier AS high
    FROM seen LEFT JOIN reports USING (day, stock)
    WINDOW so_far AS (PARTITION BY session_id, stock ORDER BY broker_us, seq),
           earlier AS (PARTITION BY session_id, stock ORDER BY broker_us, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, seq AS msg_offset, alert, stock, price
FROM (SELECT *, unnest([if(price > high, 'SESSION_HIGH', NULL), if(price < low, 'SESSION_LOW', NULL),
                        if(abs(z) > 2, 'ANOMALY', NULL), if(quoted > middle + 2 * deviation, 'BREAKOUT_UP', NULL),
                        if(quoted < middle - 2 * deviation, 'BREAKOUT_DOWN', NULL)]) AS alert
      FROM judged)
WHERE alert IS NOT NULL
