SELECT DISTINCT stock, ts_us, price FROM feed_ticks
