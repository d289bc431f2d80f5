WITH report AS (
    SELECT stock, mean::DOUBLE AS descriptive, n::DOUBLE AS predictions, latest::DOUBLE AS bollinger,
           if(n >= 5, oldest, NULL)::DOUBLE AS trends
    FROM history_stats JOIN recent_slopes USING (stock)
    QUALIFY sum(n) OVER () >= 5
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY stock) AS entry_no, stock, figure,
       (SELECT count(*) FROM feed_ticks) AS total_messages
FROM (SELECT stock, 'stocks' AS section, latest::DOUBLE AS figure FROM feed_stats
      UNION ALL
      FROM report UNPIVOT INCLUDE NULLS (figure FOR section IN (descriptive, predictions, bollinger, trends)))
