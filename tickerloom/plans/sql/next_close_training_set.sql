-- uses: bar_histories, platform_days
WITH features AS (
    SELECT ticker, trade_date, close_price, list_avg(closes[-5:]) AS ma5, list_avg(closes[-20:]) AS ma20,
        list_stddev_samp(closes[-20:]) AS volatility, closes[-2] AS close_lag1, closes[-3] AS close_lag2,
        close_price - previous_close AS price_change, 100 * price_change / previous_close AS price_change_pct,
        list_avg(volumes[-5:]) AS volume_ma5, volume / nullif(list_avg(volumes), 0) AS volume_ratio,
        coalesce(mean, 0) AS avg_sentiment, coalesce(scored, 0) AS sentiment_count,
        lead(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS target
    FROM bar_histories LEFT JOIN (FROM platform_days WHERE platform = 'reddit') USING (ticker, trade_date)
)
SELECT *, if(row_number() OVER (own ORDER BY trade_date) <= count(*) OVER own * 4 // 5, 'train', 'test') AS split
FROM features
WHERE COLUMNS(*) IS NOT NULL
WINDOW own AS (PARTITION BY ticker)
