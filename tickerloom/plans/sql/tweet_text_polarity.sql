WITH texts AS (
    SELECT doc_id, regexp_extract_all(tweet_text, '[A-Za-z]+') AS words FROM tweets
), hits AS (
    SELECT doc_id, hit.polarity * if(isfinite(modifier.factor), modifier.factor, 1) AS score, hit.subjectivity
    FROM (SELECT doc_id, unnest(words) AS word, unnest([''] || words) AS word_before FROM texts)
    JOIN sentiment_lexicon hit ON hit.token = lower(word) AND isfinite(hit.polarity)
    LEFT JOIN sentiment_lexicon modifier ON modifier.token = lower(word_before)
)
SELECT doc_id, ticker, count(score) AS hits, greatest(-1, least(1, coalesce(avg(score), 0))) AS polarity,
    coalesce(avg(subjectivity) FILTER (isfinite(subjectivity)), 0) AS subjectivity
FROM tweets LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, ticker
