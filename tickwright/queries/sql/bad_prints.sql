SELECT seq, stock, ts_us, price, lag(price) OVER in_order AS previous_price, lead(price) OVER in_order AS next_price
FROM valid_ticks
WINDOW in_order AS (PARTITION BY stock ORDER BY ts_us, seq)
QUALIFY previous_price > 0 AND next_price > 0
    AND (price > 1.5 * previous_price AND price > 1.5 * next_price
         OR 1.5 * price < previous_price AND 1.5 * price < next_price)
