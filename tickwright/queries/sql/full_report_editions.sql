WITH covered AS (
    SELECT run_date, stock, price, exact, ts_us, x, count(*) OVER (PARTITION BY run_date, stock) AS n
    FROM (SELECT DISTINCT trade_date AS run_date FROM valid_ticks) JOIN numbered_ticks ON trade_date <= run_date
    QUALIFY count(*) OVER (PARTITION BY run_date) >= 5
), figures AS (
    SELECT run_date, stock, if(min(price) < max(price), stddev_pop(price), 0) AS sd,
           avg(exact) + regr_slope(price, x) * sd / (sd + 0.01) * (n + 1) / 2 AS next_price,
           if(n >= 10, round(next_price::DECIMAL(38, 11), 4), 0)::DOUBLE AS predictions,
           if(n >= 5, round((regr_slope(price, x) FILTER (x >= n - 20))::DECIMAL(38, 12), 6), 0)::DOUBLE AS trends
    FROM covered
    GROUP BY run_date, stock, n
), chosen AS (
    SELECT run_date, stock, least(count(*) OVER (PARTITION BY run_date), 7) AS members
    FROM figures JOIN (SELECT stock, count(DISTINCT watchlist_id) AS lists FROM watchlists GROUP BY stock) USING (stock)
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY lists DESC, stock) <= 7
), prices AS (
    FROM (SELECT run_date, stock, members, ts_us // 5000000 AS bucket, avg(price) AS price
          FROM covered JOIN chosen USING (run_date, stock)
          GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY run_date, bucket) = members
)
SELECT run_date, 'correlation' AS section, a.stock, b.stock AS stock_b,
       if(least(max(a.price) - min(a.price), max(b.price) - min(b.price)) >= 1e-9,
          round(corr(a.price, b.price), 4) + 0, NULL) AS figure
FROM prices AS a JOIN prices AS b USING (run_date, bucket)
WHERE a.stock < b.stock
GROUP BY run_date, a.stock, b.stock
HAVING count(*) >= 5
UNION ALL
SELECT run_date, section, stock, '', figure FROM figures UNPIVOT (figure FOR section IN (predictions, trends))
