SELECT session_id, seq, stock, ts_us, price, if(price > high, 'SESSION_HIGH', 'SESSION_LOW') AS alert,
       if(price > high, high, low) AS previous_extreme
FROM (SELECT *, min(price) OVER earlier AS low, max(price) OVER earlier AS high
      FROM valid_ticks
      JOIN stream_sessions ON epoch_us(started_at) <= ts_us AND (stopped_at IS NULL OR ts_us < epoch_us(stopped_at))
      WINDOW earlier AS (PARTITION BY session_id, stock ORDER BY ts_us, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE price NOT BETWEEN low AND high
