SELECT live.trend AS momentum_trend, batch.trend AS slope_trend, count(*) AS stock_count,
       sum(n)::BIGINT AS tick_count, live.trend = batch.trend AS agrees
FROM history_stats AS live JOIN recent_slopes AS batch USING (stock)
GROUP BY live.trend, batch.trend
