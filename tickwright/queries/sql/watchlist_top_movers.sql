SELECT watchlist_id,
       row_number() OVER (PARTITION BY watchlist_id ORDER BY abs(momentum) DESC, stock)::INT AS mover_rank,
       stock, latest::DOUBLE AS current_price, momentum::DOUBLE AS momentum, trend
FROM list_members JOIN history_stats USING (stock)
QUALIFY mover_rank <= 3
