-- uses: usable_bars, platform_days, macro_asof_join
WITH sentiment AS (
    PIVOT platform_days ON platform IN ('twitter', 'reddit', 'news') USING max(mean) GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, usable_bars.close_price,
    last_value(volume IGNORE NULLS) OVER days AS volume,
    last_value(twitter IGNORE NULLS) OVER days AS twitter_sentiment,
    last_value(reddit IGNORE NULLS) OVER days AS reddit_sentiment,
    last_value(news IGNORE NULLS) OVER days AS news_sentiment,
    gdp, unrate, cpiaucsl, fedfunds
FROM usable_bars JOIN macro_asof_join USING (ticker, trade_date) LEFT JOIN sentiment USING (ticker, trade_date)
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
