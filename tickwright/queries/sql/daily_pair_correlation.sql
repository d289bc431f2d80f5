WITH prices AS (
    SELECT stock, trade_date, floor(ts_us / 300e6) AS bucket, avg(price) AS price FROM valid_ticks GROUP BY ALL
)
SELECT *, lag(correlation) OVER (PARTITION BY stock_a, stock_b ORDER BY trade_date) AS previous_correlation
FROM (SELECT stock_a, stock_b, a.trade_date, count(*) AS rows_used,
             if(least(max(a.price) - min(a.price), max(b.price) - min(b.price)) >= 1e-9,
                round(corr(a.price, b.price), 4) + 0, NULL) AS correlation
      FROM watched_pairs
      JOIN prices AS a ON a.stock = stock_a
      JOIN prices AS b ON b.stock = stock_b AND b.bucket = a.bucket
      GROUP BY ALL
      HAVING count(*) >= 5)
