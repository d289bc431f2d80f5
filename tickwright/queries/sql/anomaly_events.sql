SELECT seq, stock, ts_us, price, x + 1 AS ticks_so_far, mean::DOUBLE AS avg_price, std::DOUBLE AS volatility,
       z::DOUBLE AS z_score
FROM running_stats
WHERE abs(z) > 2
