SELECT msg_offset, reason, coalesce(octet_length(payload), 0) AS payload_bytes
FROM judged_messages
WHERE reason IS NOT NULL
