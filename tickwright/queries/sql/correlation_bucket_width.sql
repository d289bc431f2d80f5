WITH complete AS (
    SELECT watchlist_id, width
    FROM list_members JOIN valid_ticks USING (stock),
         unnest([5, 10, 30, 60, 300, 900, 1800, 3600, 14400, 86400]) AS widths(width)
    WHERE member_count >= 2
    GROUP BY watchlist_id, member_count, width, ts_us // (width * 1000000::BIGINT)
    HAVING count(DISTINCT stock) = member_count
), narrowest AS (
    SELECT watchlist_id, width, count(*) AS rows_used
    FROM complete
    GROUP BY watchlist_id, width
    HAVING count(*) >= 5
    QUALIFY width = min(width) OVER (PARTITION BY watchlist_id)
)
SELECT watchlist_id, coalesce(members, 0) AS member_count, width AS width_seconds, rows_used,
       CASE WHEN width IS NOT NULL THEN 'computed' WHEN members >= 2 THEN 'insufficient_overlap' END AS status
FROM (SELECT DISTINCT watchlist_id FROM watchlists)
LEFT JOIN (SELECT watchlist_id, count(*) AS members FROM list_members GROUP BY watchlist_id) USING (watchlist_id)
LEFT JOIN narrowest USING (watchlist_id)
