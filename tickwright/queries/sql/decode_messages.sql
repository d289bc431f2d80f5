SELECT seq, stock, price, ts_us FROM feed_ticks
