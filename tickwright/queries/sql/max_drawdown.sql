SELECT stock, seq, ts_us, peak::DOUBLE AS peak_price, price,
       round((100 * (exact - peak) / peak)::DECIMAL(38, 11), 4)::DOUBLE AS drawdown_pct
FROM (SELECT *, max(exact) OVER (PARTITION BY stock ORDER BY ts_us, seq) AS peak FROM valid_ticks)
WHERE peak > 0
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY drawdown_pct, ts_us, seq) = 1 AND drawdown_pct < 0
