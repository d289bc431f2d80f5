SELECT session_id, stock, n AS total_ticks, mean::DOUBLE AS avg_price, low::DOUBLE AS min_price,
       high::DOUBLE AS max_price, std::DOUBLE AS volatility, latest::DOUBLE AS current_price,
       z::DOUBLE AS z_score, abs(z) > 2 AS is_anomaly
FROM (SELECT session_id, stock, count(*) AS n, min(quoted) AS low, max(quoted) AS high,
             round(avg(exact)::DECIMAL(38, 11), 4) AS mean,
             round(coalesce(stddev_samp(price), 0)::DECIMAL(38, 11), 4) AS std,
             last(quoted ORDER BY ts_us, seq) AS latest,
             if(std > 0, round(((latest - mean) / std)::DECIMAL(38, 11), 4), 0) AS z
      FROM valid_ticks
      JOIN stream_sessions
        ON epoch_us(started_at) <= ts_us AND (stopped_at IS NULL OR ts_us < epoch_us(stopped_at))
      GROUP BY session_id, stock)
