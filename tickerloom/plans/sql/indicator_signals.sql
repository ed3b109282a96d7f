-- uses: technical_chart_series
SELECT ticker, trade_date, close_price, rsi,
    CASE WHEN rsi - 70 > 1e-9 THEN 'overbought' WHEN 30 - rsi > 1e-9 THEN 'oversold'
        WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_zone,
    macd_hist, macd_hist > 1e-9 AS macd_above_signal,
    CASE WHEN close_price - bb_upper > 1e-9 THEN 'above' WHEN bb_lower - close_price > 1e-9 THEN 'below' END AS band_side
FROM technical_chart_series
