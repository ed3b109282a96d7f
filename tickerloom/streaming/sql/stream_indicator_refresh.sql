-- uses: bar_histories
SELECT ticker, trade_date, close_price,
    if(bar_no >= 10, list_avg(closes[-10:]), NULL) AS sma_10,
    list_reduce(closes, lambda level, x: level + 2 / 11 * (x - level)) AS ema_10,
    close_price / previous_close - 1 AS daily_return,
    if(bar_no >= 11, stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 9 PRECEDING), NULL)
        AS volatility_10,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM bar_histories
