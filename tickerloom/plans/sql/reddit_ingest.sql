-- uses: scored_answer_items
WITH fetched AS (
    SELECT subject AS ticker, 'https://forum.example' || nullif(item ->> 'permalink', '') AS permalink,
        channel AS subreddit, to_timestamp(TRY_CAST(item ->> 'created_utc' AS DOUBLE)) AS created_at,
        item ->> 'title' AS title, coalesce(item ->> 'selftext', '') AS selftext, item ->> 'author' AS author,
        TRY_CAST(item ->> 'score' AS BIGINT) AS score, TRY_CAST(item ->> 'num_comments' AS BIGINT) AS num_comments,
        item ->> 'url' AS url, sentiment_polarity, sentiment_subjectivity, place
    FROM scored_answer_items
    WHERE feed = 'reddit' AND epoch(fetched_at) - epoch(created_at) <= 168 * 3600
)
SELECT * EXCLUDE (place, doc_id),
    CASE WHEN place IS NULL THEN 'untouched' WHEN count(doc_id) OVER post > 0 THEN 'matched'
        ELSE 'inserted' END AS outcome
FROM (FROM fetched UNION ALL BY NAME FROM reddit_posts)
WHERE permalink IS NOT NULL
WINDOW post AS (PARTITION BY ticker, permalink)
QUALIFY row_number() OVER (post ORDER BY place DESC NULLS LAST, doc_id DESC) = 1
