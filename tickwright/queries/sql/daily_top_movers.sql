SELECT trade_date, if(change > 0, 'GAINER', 'LOSER') AS side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(change) DESC, stock)::INT AS mover_rank,
       stock, opening::DOUBLE AS first_price, closing::DOUBLE AS last_price, change::DOUBLE AS pct_change
FROM (SELECT trade_date, stock, first(quoted ORDER BY ts_us, seq) AS opening,
             last(quoted ORDER BY ts_us, seq) AS closing,
             if(opening > 0, round((100 * (closing - opening) / opening)::DECIMAL(38, 11), 4), 0) AS change
      FROM valid_ticks
      GROUP BY trade_date, stock
      HAVING count(*) >= 5)
WHERE change <> 0
QUALIFY mover_rank <= 3
