-- uses: legacy_posts_normalize
WITH texts AS (
    SELECT doc_id, unnest([true, false]) AS is_title, regexp_extract_all(unnest([title, post_text]), '[A-Za-z]+') AS words
    FROM legacy_posts_normalize
), hits AS (
    SELECT doc_id, is_title, hit.polarity * if(isfinite(modifier.factor), modifier.factor, 1) AS score
    FROM (SELECT doc_id, is_title, unnest(words) AS word, unnest([''] || words) AS word_before FROM texts)
    JOIN sentiment_lexicon hit ON hit.token = lower(word) AND isfinite(hit.polarity)
    LEFT JOIN sentiment_lexicon modifier ON modifier.token = lower(word_before)
)
SELECT doc_id, ticker, created_at,
    greatest(-1, least(1, coalesce(avg(score) FILTER (is_title), 0))) AS title_sentiment,
    greatest(-1, least(1, coalesce(avg(score) FILTER (NOT is_title), 0))) AS text_sentiment,
    (title_sentiment + text_sentiment) / 2 AS overall_sentiment,
    CASE WHEN overall_sentiment >= 0.05 THEN 'positive' WHEN overall_sentiment <= -0.05 THEN 'negative'
        ELSE 'neutral' END AS category
FROM legacy_posts_normalize LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, ticker, created_at
