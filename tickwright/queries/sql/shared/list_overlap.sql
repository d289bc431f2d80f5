-- Every watchlist with its members, complete buckets and correlation status.
SELECT watchlist_id,
       coalesce(members.size, 0) AS member_count, coalesce(buckets.size, 0) AS rows_used,
       CASE WHEN member_count < 2 THEN NULL WHEN rows_used < 5 THEN 'insufficient_overlap'
            ELSE 'computed' END AS status
FROM (SELECT DISTINCT watchlist_id FROM watchlists)
LEFT JOIN (SELECT watchlist_id, count(*) AS size FROM list_members GROUP BY ALL) AS members USING (watchlist_id)
LEFT JOIN (SELECT watchlist_id, count(*) AS size FROM complete_buckets GROUP BY ALL) AS buckets USING (watchlist_id)
