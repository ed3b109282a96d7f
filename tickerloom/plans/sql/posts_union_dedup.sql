WITH posts AS (
    SELECT 'twitter' AS platform, ticker, doc_id,
        coalesce(tweet_id::VARCHAR, author_id || '@' || floor(epoch(created_at))::BIGINT) AS id,
        created_at AS posted_at, NULL AS channel, NULL AS title, tweet_text AS post_text, author_id AS author,
        likes AS score, sentiment_polarity
    FROM tweets
    UNION ALL
    SELECT 'reddit', ticker, doc_id, permalink, created_at, subreddit, title, selftext, author, score, sentiment_polarity
    FROM reddit_posts
    UNION ALL
    SELECT 'news', ticker, doc_id, url, published_at, outlet, title, description, NULL, NULL, sentiment_polarity
    FROM news_articles
)
SELECT platform, ticker, coalesce(nullif(id, ''), 'doc:' || doc_id) AS post_key, doc_id, count(*) OVER post AS copies,
    posted_at, channel, title, post_text, author, score, sentiment_polarity
FROM posts
WINDOW post AS (PARTITION BY platform, ticker, post_key)
QUALIFY doc_id = max(doc_id) OVER post
