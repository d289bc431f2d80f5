SELECT stock, n AS total_ticks, mean::DOUBLE AS avg_price, latest::DOUBLE AS current_price,
       n AS archived_ticks, n AS archived_offsets, last_offset
FROM feed_stats
