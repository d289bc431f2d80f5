WITH RECURSIVE links AS (
    SELECT unnest([stock_a, stock_b]) AS near, unnest([stock_b, stock_a]) AS far FROM change_links WHERE r > 0.7
),
reachable AS (
    SELECT DISTINCT stock, stock AS reached FROM list_members
    UNION
    SELECT stock, far FROM reachable JOIN links ON near = reached
)
SELECT stock, min(reached) AS group_stock, count(*) AS group_size FROM reachable GROUP BY stock
