-- uses: price_file_load
WITH moves AS (
    SELECT *, row_number() OVER days AS bar_no,
        close_price - lag(close_price) OVER days AS move,
        close_price / lag(close_price) OVER days - 1 AS daily_return,
        list(close_price) OVER (days ROWS UNBOUNDED PRECEDING) AS closes
    FROM price_file_load
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, close_price,
    if(bar_no >= 10, list_avg(closes[-10:]), NULL) AS sma_10,
    list_reduce(closes, lambda level, x: level + 2 / 11 * (x - level)) AS ema_10,
    daily_return,
    if(bar_no >= 11, stddev_samp(daily_return) OVER (days ROWS 9 PRECEDING), NULL) AS volatility_10,
    if(bar_no >= 14, 100 * sum(greatest(move, 0)) OVER (days ROWS 13 PRECEDING), NULL)
        / nullif(sum(abs(move)) OVER (days ROWS 13 PRECEDING), 0) AS rsi_14
FROM moves
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
