-- uses: decoded_messages
SELECT topic, partition_no, msg_offset, msg_key, msg_value, sent_at,
    CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN kind IS NULL THEN 'malformed' ELSE 'not_object' END AS reason
FROM decoded_messages
WHERE body IS NULL
