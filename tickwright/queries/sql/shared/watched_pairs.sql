SELECT DISTINCT a.stock AS stock_a, b.stock AS stock_b
FROM watchlists AS a JOIN watchlists AS b ON a.watchlist_id = b.watchlist_id AND a.stock < b.stock
