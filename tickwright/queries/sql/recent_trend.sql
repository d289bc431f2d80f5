SELECT stock, trend, slope::DOUBLE AS slope, recent_ticks,
       if(recent_ticks >= 5, oldest, NULL)::DOUBLE AS first_price,
       if(recent_ticks >= 5, newest, NULL)::DOUBLE AS last_price,
       CASE WHEN recent_ticks < 5 THEN NULL WHEN oldest <= 0 THEN 0
            ELSE round((100 * (newest - oldest) / oldest)::DECIMAL(38, 11), 4) END::DOUBLE AS pct_change
FROM recent_slopes
