-- uses: price_file_load, quote_ingest
WITH sent(prefix, suffix, subject, day, amount) AS (
    SELECT 'stock_data_', '_stock_data', ticker, trade_date, close_price FROM price_file_load
    UNION ALL SELECT 'indicators_', '_indicators', ticker, trade_date, close_price FROM price_file_load
    UNION ALL SELECT 'stock_data_', '_stock_data', symbol, NULL, price FROM quote_ingest
    UNION ALL SELECT 'twitter_sentiment_', '_twitter', ticker, NULL, sentiment_polarity FROM tweets
    UNION ALL SELECT 'reddit_sentiment_', '_reddit', ticker, NULL, sentiment_polarity FROM reddit_posts
    UNION ALL SELECT 'financial_news_', '_news', ticker, NULL, sentiment_polarity FROM news_articles
    UNION ALL SELECT NULL, NULL, indicator_code, obs_date, obs_value FROM macro_observations
)
SELECT coalesce(prefix || lower(subject), 'economic_indicators_general') AS topic,
    coalesce(lower(subject) || suffix, 'economic_indicators') AS collection_name,
    count(*) AS published, count(*) AS consumed,
    count(DISTINCT (lower(subject), day)) FILTER (day IS NOT NULL) AS merged_documents,
    count(*) FILTER (day IS NULL) AS appended_documents,
    sum(if(isfinite(amount), amount, 0)) AS value_sum
FROM sent
GROUP BY ALL
