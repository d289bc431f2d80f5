SELECT watchlist_id, member_count, rows_used, status, sparsest_stock
FROM list_overlap
LEFT JOIN (SELECT watchlist_id, first(stock ORDER BY buckets, stock) AS sparsest_stock
           FROM list_members
           JOIN (SELECT stock, count(*) AS buckets FROM five_second_prices GROUP BY stock) USING (stock)
           GROUP BY watchlist_id) USING (watchlist_id)
