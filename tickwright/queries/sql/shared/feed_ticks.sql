-- The ticks of accepted messages. stored_us is their time at the precision of the CSV history.
SELECT msg_offset AS seq, broker_us, stock, price, round(epoch_seconds * 1e6)::BIGINT AS ts_us,
       (ts_us + 50) // 100 * 100 AS stored_us, price::DECIMAL(24, 9) AS exact, round(exact, 4) AS quoted
FROM judged_messages
WHERE reason IS NULL
