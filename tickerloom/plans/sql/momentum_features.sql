-- uses: bar_macd
SELECT ticker, trade_date,
    if(bar_no >= 5, list_avg(closes[-5:]), NULL) AS sma_5,
    if(bar_no >= 10, list_avg(closes[-10:]), NULL) AS sma_10,
    if(bar_no >= 20, list_avg(closes[-20:]), NULL) AS sma_20,
    list_reduce(closes, lambda level, x: level + 2 / 6 * (x - level)) AS ema_5,
    list_reduce(closes, lambda level, x: level + 2 / 11 * (x - level)) AS ema_10,
    list_reduce(closes, lambda level, x: level + 2 / 21 * (x - level)) AS ema_20,
    close_price / closes[-2] - 1 AS momentum_1,
    close_price / closes[-6] - 1 AS momentum_5,
    close_price / closes[-11] - 1 AS momentum_10,
    if(bar_no >= 5, list_stddev_samp(closes[-5:]), NULL) AS volatility_5,
    if(bar_no >= 10, list_stddev_samp(closes[-10:]), NULL) AS volatility_10,
    100 * gain / (gain + nullif(loss, 0)) AS rsi_14,
    macd, macd_signal, macd - macd_signal AS macd_hist,
    volume / nullif(volumes[-2], 0) - 1 AS volume_change,
    if(list_count(volumes[-5:]) = 5, list_avg(volumes[-5:]), NULL) AS volume_ma_5,
    close_price / nullif(volume, 0) AS price_volume_ratio
FROM bar_macd
