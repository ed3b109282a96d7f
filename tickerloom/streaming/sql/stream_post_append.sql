-- uses: decoded_messages, message_fields
SELECT topic, partition_no, msg_offset, upper(subject) AS ticker, split_part(prefix, '_', 1) AS platform,
    arg_min(instant, list_position(['created_utc', 'created_at'], name)) AS created_at,
    coalesce(max(instant) FILTER (name = 'processed_at'), max(sent_at)) AS processed_at,
    max(string) FILTER (name = 'text') AS post_text,
    max(number) FILTER (name = 'sentiment_score') AS sentiment_score
FROM decoded_messages LEFT JOIN message_fields USING (place)
WHERE prefix IN ('twitter_sentiment_', 'reddit_sentiment_') AND body IS NOT NULL AND day IS NULL
GROUP BY ALL
