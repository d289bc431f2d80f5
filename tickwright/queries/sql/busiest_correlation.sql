WITH prices AS (
    FROM five_second_prices JOIN busiest_seven USING (stock)
    QUALIFY count(*) OVER (PARTITION BY time_bucket) = (SELECT count(*) FROM busiest_seven)
)
SELECT stock_a, stock_b, stock_a || '↔' || stock_b AS pair, round(r, 4) + 0 AS correlation,
       CASE WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS strength,
       if(r > 0, 'POSITIVE', 'NEGATIVE') AS direction, rows_used
FROM (SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS rows_used,
             if(least(max(a.avg_price) - min(a.avg_price), max(b.avg_price) - min(b.avg_price)) >= 1e-9,
                corr(a.avg_price, b.avg_price), NULL) AS r
      FROM prices AS a JOIN prices AS b USING (time_bucket)
      WHERE a.stock < b.stock
      GROUP BY ALL)
WHERE rows_used >= 5
