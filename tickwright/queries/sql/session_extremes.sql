SELECT seq, stock, ts_us, price, if(price > high, 'SESSION_HIGH', 'SESSION_LOW') AS alert,
       if(price > high, high, low) AS previous_extreme
FROM running_stats
WHERE price NOT BETWEEN low AND high
