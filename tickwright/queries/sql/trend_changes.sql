WITH labelled AS (
    SELECT *, if(x >= 4, round((regr_slope(price, x) OVER recent)::DECIMAL(38, 12), 6), 0) AS slope,
           CASE WHEN slope > 0.05 THEN 'UPTREND' WHEN slope < -0.05 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
    FROM numbered_ticks
    WINDOW recent AS (PARTITION BY stock ORDER BY x ROWS 19 PRECEDING)
)
SELECT seq, stock, ts_us, slope::DOUBLE AS slope,
       lag(trend) OVER (PARTITION BY stock ORDER BY x) AS previous_trend, trend
FROM labelled
QUALIFY previous_trend <> trend
