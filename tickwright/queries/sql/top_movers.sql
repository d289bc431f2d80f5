SELECT row_number() OVER (ORDER BY abs(momentum) DESC, stock)::INT AS mover_rank, stock,
       latest::DOUBLE AS current_price, momentum::DOUBLE AS momentum, z::DOUBLE AS z_score, trend
FROM history_stats
QUALIFY mover_rank <= 3
