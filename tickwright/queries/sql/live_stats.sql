SELECT stock, mean::DOUBLE AS avg_price, high::DOUBLE AS max_price, low::DOUBLE AS min_price, n AS total_ticks,
       std::DOUBLE AS volatility, latest::DOUBLE AS current_price,
       if(mean > 0, round((100 * std / mean)::DECIMAL(38, 11), 4), 0)::DOUBLE AS coeff_variation,
       z::DOUBLE AS z_score, abs(z) > 2 AS is_anomaly, momentum::DOUBLE AS momentum, trend
FROM history_stats
