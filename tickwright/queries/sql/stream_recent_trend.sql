SELECT stock, count(*) AS recent_ticks,
       if(recent_ticks >= 5, round(regr_slope(price, -age)::DECIMAL(38, 12), 6), 0)::DOUBLE AS slope,
       CASE WHEN slope > 0.05 THEN 'UPTREND' WHEN slope < -0.05 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
       first(price ORDER BY age) AS last_price
FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY ts_us DESC, seq DESC) AS age FROM feed_ticks)
WHERE age <= 20
GROUP BY stock
