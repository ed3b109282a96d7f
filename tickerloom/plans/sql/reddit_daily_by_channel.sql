-- uses: dated_posts
SELECT ticker, trade_date AS post_date, subreddit, avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity,
    sum(coalesce(score, 0))::BIGINT AS total_score, sum(coalesce(num_comments, 0))::BIGINT AS total_comments,
    count(title) AS post_count
FROM dated_posts
WHERE subreddit IS NOT NULL
GROUP BY ALL
