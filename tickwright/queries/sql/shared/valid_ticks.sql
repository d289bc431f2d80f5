-- Ticks with a stock, a finite price and a time.
SELECT seq, stock, price, epoch_us(ts) AS ts_us, price::DECIMAL(24, 9) AS exact, round(exact, 4) AS quoted,
       DATE '1970-01-01' + floor(ts_us / 86400e6)::INT AS trade_date
FROM ticks
WHERE stock <> '' AND isfinite(price) AND ts IS NOT NULL
