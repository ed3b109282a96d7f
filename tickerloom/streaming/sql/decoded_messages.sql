-- Each message once: its body if that is a JSON object, its topic's prefix, its subject, its day and its place in order.
WITH parsed AS (
    SELECT *, json_type(if(json_valid(msg_value), msg_value, NULL)) AS kind,
        if(kind = 'OBJECT', msg_value, NULL)::JSON AS body,
        regexp_extract(topic,
            '^(stock_data|indicators|twitter_sentiment|reddit_sentiment|financial_news|economic_indicators)_') AS prefix,
        if(prefix = 'economic_indicators_', '/indicator', '/ticker') AS subject_field
    FROM (SELECT DISTINCT * FROM stream_messages)
)
SELECT *,
    coalesce(nullif(if(json_type(body, subject_field) = 'VARCHAR', body ->> subject_field, ''), ''), nullif(msg_key, ''))
        AS stated_subject,
    coalesce(stated_subject, topic[len(prefix) + 1:]) AS subject,
    TRY_CAST(regexp_extract(body ->> 'date', '^\d{4}-\d\d-\d\d') AS DATE) AS day,
    row_number() OVER (ORDER BY msg_offset, partition_no, topic) AS place
FROM parsed
