-- Each stock's ridge line of price on position, and its mean squared error.
SELECT lines.*, avg((price - intercept - slope * x) ** 2) AS mse
FROM (SELECT stock, count(*) AS n, max(ts_us) AS last_us, if(min(price) < max(price), var_pop(price), NULL) AS var_y,
             coalesce(covar_pop(x, price) / var_pop(x) * sqrt(var_y) / (sqrt(var_y) + 0.01), 0) AS slope,
             avg(exact) - slope * avg(x) AS intercept
      FROM numbered_ticks
      GROUP BY stock) AS lines
JOIN numbered_ticks USING (stock)
GROUP BY ALL
