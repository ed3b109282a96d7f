SELECT topic, partition_no, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
    count(DISTINCT msg_offset) FILTER (json_type(if(json_valid(msg_value), msg_value, 'null')) <> 'OBJECT') AS rejected,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(sent_at) AS last_sent_at
FROM stream_messages
GROUP BY topic, partition_no
