-- uses: real_ticks
WITH last_ticks AS (
    SELECT * FROM real_ticks QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, quoted_at)
)
SELECT doc_id, ticker, created_at, sentiment_polarity, tick_id, quoted_at, price
FROM tweets ASOF LEFT JOIN last_ticks ON symbol = ticker AND created_at >= quoted_at
