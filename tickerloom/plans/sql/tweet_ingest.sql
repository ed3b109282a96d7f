-- uses: scored_answer_items
WITH fetched AS (
    SELECT subject AS ticker, TRY_CAST(item ->> 'id' AS BIGINT) AS tweet_id, item ->> 'author_id' AS author_id,
        TRY_CAST(item ->> 'created_at' AS TIMESTAMPTZ) AS created_at, item ->> 'text' AS tweet_text,
        coalesce(TRY_CAST(item ->> '$.public_metrics.like_count' AS BIGINT), 0) AS likes,
        coalesce(TRY_CAST(item ->> '$.public_metrics.retweet_count' AS BIGINT), 0) AS retweets,
        sentiment_polarity, sentiment_subjectivity, place
    FROM scored_answer_items
    WHERE feed = 'twitter'
), keyed AS (
    SELECT coalesce(tweet_id::VARCHAR, author_id || '@' || floor(epoch(created_at))::BIGINT) AS tweet_key, *
    FROM (FROM fetched UNION ALL BY NAME FROM tweets)
)
SELECT ticker, * EXCLUDE (ticker, tweet_id, place, doc_id),
    CASE WHEN place IS NULL THEN 'untouched' WHEN count(doc_id) OVER tweet > 0 THEN 'matched'
        ELSE 'inserted' END AS outcome
FROM keyed
WHERE tweet_key IS NOT NULL
WINDOW tweet AS (PARTITION BY ticker, tweet_key)
QUALIFY row_number() OVER (tweet ORDER BY place DESC NULLS LAST, doc_id DESC) = 1
