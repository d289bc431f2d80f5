SELECT seq, stock, quoted::DOUBLE AS price, stored_us AS ts_us FROM feed_ticks
