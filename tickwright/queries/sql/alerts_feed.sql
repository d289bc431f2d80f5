SELECT seq, alert, stock, ts_us, price
FROM (SELECT *, unnest([if(price > high, 'SESSION_HIGH', NULL),
                        if(price < low, 'SESSION_LOW', NULL),
                        if(abs(z) > 2, 'ANOMALY', NULL),
                        if(x = n - 1 AND quoted > mean + 2 * std, 'BREAKOUT_UP', NULL),
                        if(x = n - 1 AND quoted < mean - 2 * std, 'BREAKOUT_DOWN', NULL)]) AS alert
      FROM running_stats)
WHERE alert IS NOT NULL
