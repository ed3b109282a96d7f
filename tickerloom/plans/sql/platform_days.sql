-- Per ticker, day and platform: the number of posts, and the mean and spread of their polarity.
-- uses: dated_posts
SELECT ticker, trade_date, platform,
    count(*) AS posts, count(polarity) AS scored, avg(polarity) AS mean, stddev_samp(polarity) AS spread
FROM dated_posts
GROUP BY ALL
