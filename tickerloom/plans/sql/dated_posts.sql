-- The posts of all platforms that have a time, with their UTC day and finite scores.
SELECT platform, ticker, make_timestamp(epoch_us(created_at))::DATE AS trade_date,
    if(isfinite(sentiment_polarity), sentiment_polarity, NULL) AS polarity,
    if(isfinite(sentiment_subjectivity), sentiment_subjectivity, NULL) AS subjectivity,
    doc_id, title, subreddit, score, num_comments
FROM (
    SELECT 'twitter' AS platform, * FROM tweets
    UNION ALL BY NAME SELECT 'reddit' AS platform, * FROM reddit_posts
    UNION ALL BY NAME SELECT 'news' AS platform, published_at AS created_at, * FROM news_articles
)
WHERE created_at IS NOT NULL
