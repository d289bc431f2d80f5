-- The buckets of each watchlist that hold a tick of every member.
SELECT watchlist_id, time_bucket
FROM list_members JOIN five_second_prices USING (stock)
GROUP BY watchlist_id, time_bucket, member_count
HAVING count(*) = member_count
