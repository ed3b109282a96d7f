-- uses: bar_macd
WITH spreads AS (SELECT *, list_stddev_samp(closes[-20:]) AS spread FROM bar_macd)
SELECT ticker, trade_date, close_price, volume,
    if(bar_no >= 5, list_avg(closes[-5:]), NULL) AS ma5,
    if(bar_no >= 20, list_avg(closes[-20:]), NULL) AS ma20,
    ma20 + 2 * spread AS bb_upper, ma20 - 2 * spread AS bb_lower, 100 * spread / ma20 AS volatility_pct,
    100 * (close_price / previous_close - 1) AS change_pct,
    100 * gain / (gain + if(loss = 0, 0.001, loss)) AS rsi,
    macd, macd_signal, macd - macd_signal AS macd_hist
FROM spreads
