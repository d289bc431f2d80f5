SELECT stock, latest::DOUBLE AS current_price,
       if(line.n < 10, 0, round(intercept + slope * line.n, 4)) AS predicted_next,
       if(line.n < 10, 0, round(1 - mse / var_y, 4) + 0) AS r2, if(line.n < 10, 0, round(sqrt(mse), 4)) AS rmse
FROM feed_stats LEFT JOIN ridge_lines AS line USING (stock)
