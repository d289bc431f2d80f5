SELECT watchlist_id, row_number() OVER (PARTITION BY watchlist_id ORDER BY stock)::INT AS stock_position, stock,
       (sum(n) OVER (PARTITION BY watchlist_id))::BIGINT AS total_rows, n AS count, mean::DOUBLE AS mean,
       std::DOUBLE AS std, latest::DOUBLE AS current_price, signal, status AS correlation_status
FROM list_members JOIN history_stats USING (stock) JOIN list_overlap USING (watchlist_id)
QUALIFY total_rows >= 5
