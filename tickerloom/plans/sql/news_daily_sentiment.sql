-- uses: dated_posts
SELECT ticker, trade_date AS news_date,
    avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity, count(*) AS article_count
FROM dated_posts
WHERE platform = 'news'
GROUP BY ALL
