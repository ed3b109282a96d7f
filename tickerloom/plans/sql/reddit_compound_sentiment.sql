WITH texts AS (
    SELECT doc_id, unnest([true, false]) AS is_title, regexp_extract_all(unnest([title, selftext]), '[A-Za-z]+') AS words
    FROM reddit_posts
), sums AS (
    SELECT doc_id, is_title, sum(hit.valence * if(isfinite(modifier.factor), modifier.factor, 1)) AS total
    FROM (SELECT doc_id, is_title, unnest(words) AS word, unnest([''] || words) AS word_before FROM texts)
    JOIN sentiment_lexicon hit ON hit.token = lower(word) AND isfinite(hit.valence)
    LEFT JOIN sentiment_lexicon modifier ON modifier.token = lower(word_before)
    GROUP BY doc_id, is_title
)
SELECT doc_id, ticker,
    coalesce(max(total / sqrt(total * total + 15)) FILTER (is_title), 0) AS title_sentiment,
    coalesce(max(total / sqrt(total * total + 15)) FILTER (NOT is_title), 0) AS selftext_sentiment,
    (title_sentiment + selftext_sentiment) / 2 AS overall_sentiment,
    CASE WHEN overall_sentiment >= 0.05 THEN 'positive' WHEN overall_sentiment <= -0.05 THEN 'negative'
        ELSE 'neutral' END AS category
FROM reddit_posts LEFT JOIN sums USING (doc_id)
GROUP BY doc_id, ticker
