-- uses: dated_posts
SELECT ticker, trade_date AS post_date, platform,
    avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity, count(*) AS post_count
FROM dated_posts
WHERE platform <> 'news'
GROUP BY ALL
