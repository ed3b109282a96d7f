-- uses: stream_post_append
SELECT ticker, platform, make_timestamp(epoch_us(created_at))::DATE AS post_date, count(*) AS post_count,
    avg(sentiment_score) AS avg_sentiment, stddev_samp(sentiment_score) AS sentiment_std,
    count(*) FILTER (sentiment_score >= 0.05) AS positive_posts,
    count(*) FILTER (sentiment_score <= -0.05) AS negative_posts
FROM stream_post_append
WHERE created_at IS NOT NULL AND sentiment_score IS NOT NULL
GROUP BY ALL
