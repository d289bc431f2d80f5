SELECT seq, stock, ts_us, price, (mean - 2 * std)::DOUBLE AS lower_band, mean::DOUBLE AS middle_band,
       (mean + 2 * std)::DOUBLE AS upper_band,
       CASE WHEN quoted > mean + 2 * std THEN 'BREAKOUT_UP' WHEN quoted < mean - 2 * std THEN 'BREAKOUT_DOWN'
            ELSE 'WITHIN_BANDS' END AS signal
FROM valid_ticks JOIN history_stats USING (stock)
