SELECT stock, row_number() OVER (PARTITION BY stock ORDER BY ts_us, seq)::INT AS step, seq AS msg_offset,
       round(intercept + slope * (n - 1 + step), 4) AS predicted_price, price AS actual_price
FROM ridge_lines JOIN feed_ticks USING (stock)
WHERE n >= 10 AND ts_us >= last_us + 50
QUALIFY step <= 5
