SELECT time_bucket,
       max(avg_price) FILTER (place = 1) AS price_1, max(avg_price) FILTER (place = 2) AS price_2,
       max(avg_price) FILTER (place = 3) AS price_3, max(avg_price) FILTER (place = 4) AS price_4,
       max(avg_price) FILTER (place = 5) AS price_5, max(avg_price) FILTER (place = 6) AS price_6,
       max(avg_price) FILTER (place = 7) AS price_7,
       count(*) = (SELECT count(*) FROM busiest_seven) AS is_complete
FROM five_second_prices JOIN busiest_seven USING (stock)
GROUP BY time_bucket
