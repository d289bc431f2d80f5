WITH predicted AS (
    SELECT stock, x, price, lag(price) OVER (PARTITION BY stock ORDER BY x) AS naive,
           stddev_pop(price) OVER earlier AS sd,
           regr_slope(price, x) OVER earlier * sd / (sd + 0.01) AS slope,
           avg(price) OVER earlier + slope * (x - avg(x) OVER earlier) AS prediction
    FROM numbered_ticks
    WINDOW earlier AS (PARTITION BY stock ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT stock, count(*) AS forecast_count, round(avg(abs(price - prediction)), 6) AS mae,
       round(sqrt(avg((price - prediction) ** 2)), 6) AS rmse,
       round(avg(abs(price - naive)::DECIMAL(24, 9))::DECIMAL(38, 13), 6)::DOUBLE AS naive_mae
FROM predicted
WHERE x >= 10
GROUP BY stock
