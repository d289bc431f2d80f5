WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY seq) - 1 AS x FROM feed_ticks),
lines AS (
    SELECT stock, count(*) AS n, regr_slope(price, x) * stddev_pop(price) / (stddev_pop(price) + 0.01) AS slope,
           avg(exact) - slope * avg(x) AS intercept
    FROM numbered
    GROUP BY stock
)
SELECT stock, n AS data_points, if(n >= 10, 'trained', 'insufficient_data') AS model_status,
       if(n >= 10, round(intercept + slope * n, 4), 0) AS predicted_next,
       if(n >= 10, round(sqrt(avg((price - intercept - slope * x) ** 2)), 4), 0) AS rmse
FROM lines JOIN numbered USING (stock)
GROUP BY stock, n, slope, intercept
