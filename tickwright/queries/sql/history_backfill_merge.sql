WITH kept AS (SELECT stock, price, ts_us FROM valid_ticks),
     inserted AS (SELECT stock, quoted::DOUBLE, stored_us FROM feed_ticks EXCEPT FROM kept)
SELECT DATE '1970-01-01' + floor(ts_us / 86400e6)::INT AS trade_date, stock,
       count(*) FILTER (NOT is_new) AS kept_ticks, count(*) FILTER (is_new) AS inserted_ticks,
       avg(price) AS avg_price
FROM (SELECT *, false AS is_new FROM kept UNION ALL SELECT *, true FROM inserted)
GROUP BY ALL
