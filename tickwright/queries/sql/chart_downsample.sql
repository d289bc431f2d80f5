SELECT seq, stock, (100 * x // n)::INT AS slice_no, ts_us, price
FROM numbered_ticks
QUALIFY 1 IN (row_number() OVER (PARTITION BY stock, slice_no ORDER BY x),
              row_number() OVER (PARTITION BY stock, slice_no ORDER BY x DESC),
              row_number() OVER (PARTITION BY stock, slice_no ORDER BY price, x),
              row_number() OVER (PARTITION BY stock, slice_no ORDER BY price DESC, x))
