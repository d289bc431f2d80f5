WITH states AS (FROM running_stats QUALIFY x = max(x) OVER (PARTITION BY stock, ts_us))
SELECT request_id, asked.stock, coalesce(x + 1, 0) AS total_ticks, seq AS tick_seq, price AS current_price,
       mean::DOUBLE AS avg_price, std::DOUBLE AS volatility
FROM (SELECT DISTINCT request_id, stock, epoch_us(requested_at) AS asked_us FROM chart_requests) AS asked
ASOF LEFT JOIN states ON asked.stock = states.stock AND asked_us >= ts_us
