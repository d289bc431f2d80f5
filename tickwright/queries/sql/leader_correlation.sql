FROM (SELECT a.stock, b.stock AS leader, count(*) AS rows_used, round(corr(a.price, b.price), 4) + 0 AS correlation
      FROM hourly_prices AS a JOIN hourly_prices AS b USING (hour_bucket)
      WHERE a.stock <> b.stock AND b.stock IN (SELECT stock FROM busiest_seven)
      GROUP BY ALL
      HAVING count(*) >= 5 AND least(max(a.price) - min(a.price), max(b.price) - min(b.price)) >= 1e-9)
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY abs(correlation) DESC, leader) = 1
