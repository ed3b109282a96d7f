-- uses: usable_bars, volume_anomalies, dated_posts
WITH days AS (
    SELECT ticker, trade_date, count(*) FILTER (platform = 'twitter') AS tweets,
        count(*) FILTER (platform = 'reddit') AS posts, count(*) FILTER (platform = 'news') AS articles,
        first({title: title, polarity: polarity} ORDER BY abs(polarity) DESC, doc_id DESC)
            FILTER (platform = 'news' AND title IS NOT NULL AND polarity IS NOT NULL) AS strongest
    FROM dated_posts
    GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, volume_z, close_price / previous_close - 1 AS daily_return,
    coalesce(tweets, 0) AS tweet_count, coalesce(posts, 0) AS reddit_count, coalesce(articles, 0) AS news_count,
    strongest.title AS headline, strongest.polarity AS headline_polarity
FROM volume_anomalies JOIN usable_bars USING (ticker, trade_date) LEFT JOIN days USING (ticker, trade_date)
WHERE is_anomaly
