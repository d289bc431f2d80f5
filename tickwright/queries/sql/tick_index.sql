SELECT seq, stock, ts_us, price, x AS tick_index FROM numbered_ticks
