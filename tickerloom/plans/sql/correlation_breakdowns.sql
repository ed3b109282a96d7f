-- uses: five_source_merge
WITH factors AS (
    SELECT ticker, trade_date, close_price, unnest(['volume', 'twitter', 'reddit']) AS factor,
        unnest([volume, twitter_sentiment, reddit_sentiment]) AS x
    FROM five_source_merge
), rolling AS (
    SELECT ticker, trade_date, factor,
        if(count(x) OVER bars = 20 AND max(x) OVER bars - min(x) OVER bars >= 1e-9
            AND max(close_price) OVER bars - min(close_price) OVER bars >= 1e-9,
            corr(close_price, x) OVER bars, NULL) AS correlation
    FROM factors
    WINDOW bars AS (PARTITION BY ticker, factor ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT *,
    abs(correlation - lag(correlation) OVER (PARTITION BY ticker, factor ORDER BY trade_date)) AS correlation_change,
    correlation_change - 0.5 > 1e-9 AS is_anomaly
FROM rolling
QUALIFY correlation_change IS NOT NULL
