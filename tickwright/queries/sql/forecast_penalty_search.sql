WITH trained AS (
    SELECT stock, count(*) AS train_ticks, avg(x) AS mean_x, avg(price) AS mean_y,
           regr_slope(price, x) AS plain_slope, stddev_pop(price) AS sd,
           unnest([0, 0.01, 0.1, 1, 10]::DOUBLE[]) AS penalty
    FROM numbered_ticks
    WHERE n >= 20 AND x < 4 * n // 5
    GROUP BY stock
),
errors AS (
    SELECT stock, penalty, train_ticks,
           price - mean_y - if(sd > 0, plain_slope * sd / (sd + penalty), 0) * (x - mean_x) AS miss
    FROM trained JOIN numbered_ticks USING (stock)
    WHERE x >= train_ticks
)
SELECT stock, penalty, train_ticks, round(sqrt(avg(miss * miss)), 4) AS holdout_rmse,
       row_number() OVER (PARTITION BY stock ORDER BY holdout_rmse, penalty) = 1 AS is_best
FROM errors
GROUP BY stock, penalty, train_ticks
