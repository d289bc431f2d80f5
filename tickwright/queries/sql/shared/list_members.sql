-- The distinct stocks of each watchlist that have ticks.
SELECT *, count(*) OVER (PARTITION BY watchlist_id) AS member_count
FROM (SELECT DISTINCT watchlist_id, stock FROM watchlists WHERE stock IN (SELECT stock FROM valid_ticks))
