-- uses: real_ticks
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT tick_id, symbol, row_number() OVER series AS tick_no, price,
        if(tick_no >= 20, avg(price) OVER (series ROWS 19 PRECEDING), NULL) AS sma_20,
        list(price) OVER (series ROWS 19 PRECEDING) AS prices
    FROM real_ticks
    WINDOW series AS (PARTITION BY symbol ORDER BY quoted_at, tick_id)
), averages AS (
    SELECT symbol, tick_no, price AS ema_12, price AS ema_20, price AS ema_26, 0::DOUBLE AS macd_signal
    FROM numbered
    WHERE tick_no = 1
    UNION ALL
    SELECT tick.symbol, tick.tick_no, ema_12 + 2 / 13 * (price - ema_12) AS fast, ema_20 + 2 / 21 * (price - ema_20),
        ema_26 + 2 / 27 * (price - ema_26) AS slow, macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages JOIN numbered tick ON tick.symbol = averages.symbol AND tick.tick_no = averages.tick_no + 1
)
SELECT tick_id, symbol, tick_no, price, sma_20,
    if(list_max(prices) > list_min(prices), (price - sma_20) / list_stddev_samp(prices), NULL) AS price_z,
    ema_20, ema_12 - ema_26 AS macd, macd_signal
FROM numbered JOIN averages USING (symbol, tick_no)
