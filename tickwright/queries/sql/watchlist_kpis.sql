SELECT watchlist_id, coalesce(sum(n), 0)::BIGINT AS total_messages, count(n) AS active_stocks,
       count(*) FILTER (abs(z) > 2) AS anomaly_count
FROM (SELECT DISTINCT watchlist_id, stock FROM watchlists) LEFT JOIN feed_stats USING (stock)
GROUP BY watchlist_id
