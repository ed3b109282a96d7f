-- uses: scored_answer_items
WITH fetched AS (
    SELECT subject AS ticker, item ->> 'url' AS url, coalesce(item ->> '$.source.name', '') AS outlet,
        TRY_CAST(item ->> 'publishedAt' AS TIMESTAMPTZ) AS published_at, coalesce(item ->> 'title', '') AS title,
        coalesce(item ->> 'description', '') AS description, sentiment_polarity, sentiment_subjectivity, place
    FROM scored_answer_items
    WHERE feed = 'news'
)
SELECT * EXCLUDE (place, doc_id),
    CASE WHEN place IS NULL THEN 'untouched' WHEN count(doc_id) OVER article > 0 THEN 'matched'
        ELSE 'inserted' END AS outcome
FROM (FROM fetched UNION ALL BY NAME FROM news_articles)
WHERE url <> ''
WINDOW article AS (PARTITION BY ticker, url)
QUALIFY row_number() OVER (article ORDER BY place DESC NULLS LAST, doc_id DESC) = 1
