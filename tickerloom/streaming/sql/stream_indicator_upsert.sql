-- uses: decoded_messages, message_fields
SELECT upper(subject) AS ticker, day AS trade_date,
    arg_max_null(number, place) FILTER (name = 'sma_20') AS sma_20,
    arg_max_null(number, place) FILTER (name = 'ema_20') AS ema_20,
    arg_max_null(number, place) FILTER (name = 'rsi_14') AS rsi_14,
    arg_max_null(number, place) FILTER (name = 'macd') AS macd,
    arg_max_null(number, place) FILTER (name = 'macd_signal') AS macd_signal,
    arg_max_null(number, place) FILTER (name = 'macd_hist') AS macd_hist,
    arg_max_null(number, place) FILTER (name = 'volatility') AS volatility,
    arg_max_null(string, place) FILTER (name = 'indicator') AS named_indicator,
    arg_max_null(number, place) FILTER (name = 'value') AS named_value
FROM decoded_messages JOIN message_fields USING (place)
WHERE prefix = 'indicators_' AND day IS NOT NULL
GROUP BY ALL
