-- Every message with its fields, and the reason to reject it if there is one.
SELECT msg_offset, epoch_us(broker_ts) AS broker_us, payload,
       if(json_type(body, '$.stock') = 'VARCHAR', json_extract_string(body, '$.stock'), NULL) AS stock,
       if(json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(body, '$.price') AS DOUBLE), NULL) AS price,
       if(json_type(body, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(body, '$.timestamp') AS DOUBLE), NULL) AS epoch_seconds,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'EMPTY'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
            WHEN coalesce(stock, '') = '' THEN 'BAD_STOCK'
            WHEN isfinite(price) IS NOT TRUE THEN 'BAD_PRICE'
            WHEN (epoch_seconds >= 0 AND epoch_seconds < 1e10) IS NOT TRUE THEN 'BAD_TIME' END AS reason
FROM (SELECT *, if(json_valid(try(decode(payload))), try(decode(payload)), NULL) AS body FROM tick_messages)
