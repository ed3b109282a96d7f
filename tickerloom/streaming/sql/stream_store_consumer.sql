-- uses: decoded_messages
SELECT CASE prefix
        WHEN 'stock_data_' THEN lower(subject) || '_stock_data'
        WHEN 'indicators_' THEN lower(subject) || '_indicators'
        WHEN 'twitter_sentiment_' THEN lower(subject) || '_twitter'
        WHEN 'reddit_sentiment_' THEN lower(subject) || '_reddit'
        WHEN 'financial_news_' THEN lower(subject) || '_news'
        WHEN 'economic_indicators_' THEN 'economic_indicators'
        ELSE replace(topic, '-', '_') END AS collection_name,
    count(*) AS messages,
    count(DISTINCT (lower(subject), day)) FILTER (day IS NOT NULL) AS merged_documents,
    count(*) FILTER (day IS NULL) AS appended_documents
FROM decoded_messages
WHERE body IS NOT NULL
GROUP BY collection_name
