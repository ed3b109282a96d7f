-- The items of answers with the polarity and subjectivity of their text.
-- uses: answer_items
WITH texts AS (
    SELECT place, regexp_extract_all(CASE feed
        WHEN 'reddit' THEN concat(item ->> 'title', ' ', item ->> 'selftext')
        WHEN 'news' THEN concat(item ->> 'title', '. ', item ->> 'description')
        ELSE item ->> 'text' END, '[A-Za-z]+') AS words
    FROM answer_items
), scores AS (
    SELECT place, avg(hit.polarity * if(isfinite(modifier.factor), modifier.factor, 1)) AS polarity,
        avg(hit.subjectivity) FILTER (isfinite(hit.subjectivity)) AS subjectivity
    FROM (SELECT place, unnest(words) AS word, unnest([''] || words) AS word_before FROM texts)
    JOIN sentiment_lexicon hit ON hit.token = lower(word) AND isfinite(hit.polarity)
    LEFT JOIN sentiment_lexicon modifier ON modifier.token = lower(word_before)
    GROUP BY place
)
SELECT answer_items.*,
    greatest(-1, least(1, coalesce(polarity, 0))) AS sentiment_polarity,
    coalesce(subjectivity, 0) AS sentiment_subjectivity
FROM answer_items LEFT JOIN scores USING (place)
