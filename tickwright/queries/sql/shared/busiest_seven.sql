SELECT stock, row_number() OVER (ORDER BY count(*) DESC, stock) AS place
FROM valid_ticks
GROUP BY stock
QUALIFY place <= 7
