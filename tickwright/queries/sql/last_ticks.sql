SELECT stock, (x - greatest(n - 20, 0))::INT AS recent_index, seq, ts_us, price
FROM numbered_ticks
WHERE x >= n - 20
