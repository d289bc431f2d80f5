SELECT seq, stock, price, ts_us FROM valid_ticks WHERE stock IN (SELECT stock FROM watchlists)
