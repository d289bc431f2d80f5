WITH figures AS (
    SELECT stock, count(*) AS n, avg(quoted) AS exact_mean, stddev_pop(quoted) AS sd,
           round(exact_mean::DECIMAL(38, 11), 4) AS mean,
           round(coalesce(stddev_samp(quoted), 0)::DECIMAL(38, 11), 4) AS std,
           last(quoted ORDER BY seq) AS arrived, last(quoted ORDER BY x) AS latest,
           arrived - mean AS distance, regr_slope(quoted, x) AS slope
    FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY stored_us, seq) AS x FROM feed_ticks)
    GROUP BY stock
)
SELECT row_number() OVER (ORDER BY abs(distance) DESC, stock)::INT AS mover_rank, stock,
       arrived::DOUBLE AS current_price, distance::DOUBLE AS momentum,
       if(std > 0, round((distance / std)::DECIMAL(38, 11), 4), 0)::DOUBLE AS z_score,
       CASE WHEN distance > 1 THEN 'UPTREND' WHEN distance < -1 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
       CASE WHEN latest > mean + 2 * std THEN 'BREAKOUT_UP' WHEN latest < mean - 2 * std THEN 'BREAKOUT_DOWN'
            ELSE 'WITHIN_BANDS' END AS signal,
       if(n >= 10, round(exact_mean + slope * sd / (sd + 0.01) * (n + 1) / 2, 4), 0) AS predicted_next
FROM figures
QUALIFY mover_rank <= 3
