SELECT min(seq) AS seq, stock, price, ts_us, count(*) AS copies FROM valid_ticks GROUP BY stock, price, ts_us
