-- The bars that have every technical, sentiment and economic feature and a next close, of tickers with six or more.
-- uses: momentum_features, five_source_merge
WITH labelled AS (
    SELECT * REPLACE (coalesce(twitter_sentiment, 0) AS twitter_sentiment,
            coalesce(reddit_sentiment, 0) AS reddit_sentiment, coalesce(news_sentiment, 0) AS news_sentiment),
        lead(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS target
    FROM momentum_features JOIN five_source_merge USING (ticker, trade_date)
)
SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ticker) >= 6
