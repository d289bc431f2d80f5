SELECT stock, live.latest::DOUBLE AS current_price, live.z::DOUBLE AS z_score, live.trend,
       (batch.mean - 2 * batch.std)::DOUBLE AS lower_band, (batch.mean + 2 * batch.std)::DOUBLE AS upper_band,
       batch.signal
FROM feed_stats AS live LEFT JOIN history_stats AS batch USING (stock)
