SELECT DATE '1970-01-01' + (ts_us // 86400000000)::INT AS trade_date, stock, count(*) AS tick_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us
FROM judged_lines
WHERE accepted
GROUP BY ALL
