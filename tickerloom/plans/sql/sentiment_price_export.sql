-- uses: usable_bars, dated_posts, reddit_compound_sentiment
WITH days AS (
    SELECT ticker, trade_date, avg(overall_sentiment) AS avg_sentiment, count(*) AS post_count
    FROM dated_posts JOIN reddit_compound_sentiment USING (doc_id, ticker)
    WHERE platform = 'reddit'
    GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (bar_no, bar_count, previous_close) FROM usable_bars LEFT JOIN days USING (ticker, trade_date)
)
SELECT ticker, trade_date, coalesce(
    last_value(COLUMNS('_price|volume|sentiment|count') IGNORE NULLS) OVER (bars ROWS UNBOUNDED PRECEDING),
    first_value(COLUMNS('_price|volume|sentiment|count') IGNORE NULLS)
        OVER (bars ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
FROM merged
WINDOW bars AS (PARTITION BY ticker ORDER BY trade_date)
