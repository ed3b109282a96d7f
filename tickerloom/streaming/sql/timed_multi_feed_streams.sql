-- What live_messages holds beyond the last offsets of stream_messages, routed as the general consumer does.
WITH routes(prefix, feed, pace, suffix, subject_field) AS (
    VALUES ('stock_data_', 'prices', 1, '_stock_data', '/ticker'), ('indicators_', 'prices', 1, '_indicators', '/ticker'),
        ('twitter_sentiment_', 'sentiment', 10, '_twitter', '/ticker'),
        ('reddit_sentiment_', 'sentiment', 10, '_reddit', '/ticker'),
        ('financial_news_', 'news', 20, '_news', '/ticker'), ('economic_indicators_', 'economic', 240, NULL, '/indicator')
), backlog AS (
    SELECT topic, partition_no, max(msg_offset) AS last_offset FROM stream_messages GROUP BY ALL
), arrived AS (
    SELECT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS body,
        lower(coalesce(nullif(if(json_type(body, subject_field) = 'VARCHAR', body ->> subject_field, ''), ''),
            nullif(msg_key, ''), topic[len(prefix) + 1:])) AS subject,
        TRY_CAST(regexp_extract(body ->> 'date', '^\d{4}-\d\d-\d\d') AS DATE) AS day
    FROM (SELECT DISTINCT * FROM live_messages) LEFT JOIN backlog USING (topic, partition_no)
    JOIN routes ON starts_with(topic, prefix)
    WHERE last_offset IS NULL OR msg_offset > last_offset
)
SELECT feed, (60 * pace)::DOUBLE AS interval_seconds, coalesce(subject || suffix, 'economic_indicators') AS collection_name,
    count(*) AS messages,
    count(DISTINCT (subject, day)) FILTER (day IS NOT NULL) AS merged_documents,
    count(*) FILTER (day IS NULL) AS appended_documents
FROM arrived
WHERE json_type(body) = 'OBJECT'
GROUP BY ALL
