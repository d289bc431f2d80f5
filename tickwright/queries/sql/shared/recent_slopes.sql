-- The slope and trend of each stock's last 20 ticks.
SELECT stock, count(*) AS recent_ticks, first(quoted ORDER BY x) AS oldest, last(quoted ORDER BY x) AS newest,
       if(recent_ticks >= 5, round(regr_slope(price, x)::DECIMAL(38, 12), 6), 0) AS slope,
       CASE WHEN slope > 0.05 THEN 'UPTREND' WHEN slope < -0.05 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
FROM numbered_ticks
WHERE x >= n - 20
GROUP BY stock
