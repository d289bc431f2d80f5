SELECT seq AS msg_offset, stock, price, (mean - 2 * std)::DOUBLE AS lower_band,
       (mean + 2 * std)::DOUBLE AS upper_band,
       CASE WHEN mean IS NULL THEN 'NO_BANDS' WHEN quoted > mean THEN 'BREAKOUT_UP' ELSE 'BREAKOUT_DOWN' END AS signal
FROM feed_ticks LEFT JOIN history_stats USING (stock)
WHERE mean IS NULL OR abs(quoted - mean) > 2 * std
