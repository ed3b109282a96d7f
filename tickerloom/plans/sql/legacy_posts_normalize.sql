-- uses: document_fields
WITH fields AS (
    SELECT *,
        if(instant IS NULL, NULL, list_position(['created_utc', 'post_date', 'created_at', 'date', 'timestamp'], name))
            AS time_rank,
        list_filter([regexp_extract(collection_name, pattern, 1)
            FOR pattern IN ['^reddit_data\.(.+)$', '^reddit_data_(.+)$', '^(.+)_reddit$', '^(.+)_reddit_data$']],
            lambda found: found <> '')[1] AS owner
    FROM document_fields
)
SELECT doc_id,
    upper(trim(if(collection_name = 'reddit_data',
        arg_min(nullif(trim(string), ''), list_position(['ticker', 'symbol'], name)), owner))) AS ticker,
    arg_min(instant, time_rank) AS created_at,
    arg_min(name, time_rank) AS time_field,
    max(string) FILTER (name = 'title') AS title,
    arg_min(string, list_position(['selftext', 'body', 'text', 'content'], name)) AS post_text
FROM fields
GROUP BY doc_id, collection_name, owner
HAVING ticker <> '' AND created_at IS NOT NULL
