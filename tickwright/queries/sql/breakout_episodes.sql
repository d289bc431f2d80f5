WITH outside AS (
    SELECT seq, stock, ts_us, price, x, if(quoted > mean, 'BREAKOUT_UP', 'BREAKOUT_DOWN') AS signal
    FROM numbered_ticks JOIN history_stats USING (stock)
    WHERE abs(quoted - mean) > 2 * std
)
SELECT first(seq ORDER BY x) AS start_seq, stock, signal, min(ts_us) AS start_ts_us, max(ts_us) AS end_ts_us,
       count(*) AS tick_count, if(signal = 'BREAKOUT_UP', max(price), min(price)) AS peak_price
FROM (SELECT *, x - row_number() OVER (PARTITION BY stock, signal ORDER BY x) AS episode FROM outside)
GROUP BY stock, signal, episode
