-- uses: bar_histories, platform_days
SELECT ticker, trade_date, close_price,
    list_avg(closes[-5:]) AS ma_5, list_avg(closes[-10:]) AS ma_10,
    list_avg(closes[-20:]) AS ma_20, list_avg(closes[-50:]) AS ma_50,
    list_stddev_samp(closes[-5:]) AS volatility_5, list_stddev_samp(closes[-20:]) AS volatility_20,
    closes[-2] AS close_lag_1, closes[-3] AS close_lag_2, closes[-4] AS close_lag_3,
    closes[-5] AS close_lag_4, closes[-6] AS close_lag_5,
    close_price - previous_close AS price_change, 100 * price_change / previous_close AS price_change_pct,
    high_price - low_price AS hl_spread, 100 * hl_spread / close_price AS hl_spread_pct,
    coalesce(posts, 0) AS post_count, coalesce(mean, 0) AS avg_sentiment, coalesce(spread, 0) AS sentiment_volatility
FROM bar_histories LEFT JOIN (FROM platform_days WHERE platform = 'reddit') USING (ticker, trade_date)
