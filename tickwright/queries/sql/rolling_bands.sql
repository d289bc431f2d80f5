SELECT seq, stock, ts_us, price, size::INT AS band_ticks, mean - 2 * std AS lower_band, mean AS middle_band,
       mean + 2 * std AS upper_band,
       CASE WHEN price > upper_band + 1e-6 THEN 'BREAKOUT_UP' WHEN price < lower_band - 1e-6 THEN 'BREAKOUT_DOWN'
            ELSE 'WITHIN_BANDS' END AS signal
FROM (SELECT *, count(*) OVER recent AS size, avg(price) OVER recent AS mean,
             coalesce(stddev_samp(price) OVER recent, 0) AS std
      FROM valid_ticks
      WINDOW recent AS (PARTITION BY stock ORDER BY ts_us, seq ROWS 19 PRECEDING))
