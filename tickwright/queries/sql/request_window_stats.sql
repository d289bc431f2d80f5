SELECT request_id, asked.stock, count(seq) AS tick_count,
       first(price ORDER BY ts_us, seq) AS first_price, last(price ORDER BY ts_us, seq) AS last_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT DISTINCT request_id, stock, epoch_us(requested_at) AS asked_us FROM chart_requests) AS asked
LEFT JOIN valid_ticks ON asked.stock = valid_ticks.stock AND ts_us > asked_us - 300000000 AND ts_us <= asked_us
GROUP BY request_id, asked.stock
