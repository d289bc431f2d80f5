WITH kept AS (
    SELECT stock, count(*) AS ticks
    FROM valid_ticks
    WHERE trade_date IN (SELECT DISTINCT trade_date FROM valid_ticks ORDER BY trade_date DESC LIMIT 5)
    GROUP BY stock
)
SELECT stock, coalesce(ticks, 0) AS kept_ticks, n - kept_ticks AS expired_ticks, mean::DOUBLE AS avg_price,
       std::DOUBLE AS volatility, low::DOUBLE AS min_price, high::DOUBLE AS max_price, latest::DOUBLE AS current_price,
       if(n >= 10, round(intercept + slope * n, 4), 0) AS predicted_next
FROM history_stats JOIN ridge_lines USING (stock, n) LEFT JOIN kept USING (stock)
