SELECT stock, seq, price AS current_price, ts_us, max(ts_us) OVER () - ts_us AS age_us
FROM numbered_ticks
WHERE x = n - 1
