WITH expected AS (
    SELECT lower(ticker) AS name, upper(ticker) AS ticker,
        unnest(['stock_data_', 'indicators_', 'twitter_sentiment_', 'reddit_sentiment_', 'financial_news_']) AS prefix
    FROM (SELECT DISTINCT ticker FROM daily_bars)
    UNION SELECT 'general', NULL, 'economic_indicators_'
)
SELECT prefix || name AS topic, prefix AS topic_prefix, ticker
FROM expected
WHERE prefix || name NOT IN (SELECT topic FROM stream_messages)
