SELECT stock, if(n >= 10, 'trained', 'insufficient_data') AS model_status, n AS data_points,
       coalesce(steps[1], 0) AS predicted_next,
       steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4, steps[5] AS step_5,
       if(n >= 10, round(1 - mse / var_y, 4) + 0, 0) AS r2, if(n >= 10, round(sqrt(mse), 4), 0) AS rmse
FROM (SELECT *, [round(intercept + slope * (n + h), 4) FOR h IN range(5) IF n >= 10] AS steps FROM ridge_lines)
