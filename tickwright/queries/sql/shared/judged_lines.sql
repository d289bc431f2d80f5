-- Every archive line with its three fields, and whether it is a tick.
SELECT line_id, file_name, line_text,
       if(starts_with(fields.stock, '"'), replace(fields.stock[2:-2], '""', '"'), fields.stock) AS stock,
       try_cast(trim(fields.price, '"') AS DOUBLE) AS price,
       try_cast(trim(fields.time, '"') AS DOUBLE) AS epoch_seconds,
       coalesce(stock <> '' AND isfinite(price) AND epoch_seconds >= 0 AND epoch_seconds < 1e10, false) AS accepted,
       if(accepted, round(epoch_seconds * 1e6), NULL)::BIGINT AS ts_us
FROM (SELECT *, regexp_extract(line_text, '^("(?:[^"]|"")*"|[^",]*),([-+.eE"0-9]*),([-+.eE"0-9]*)$',
                               ['stock', 'price', 'time']) AS fields
      FROM archive_lines)
