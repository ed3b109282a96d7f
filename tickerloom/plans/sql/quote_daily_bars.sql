-- uses: real_ticks
SELECT symbol, make_timestamp(epoch_us(quoted_at))::DATE AS trade_date,
    first(price ORDER BY quoted_at, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY quoted_at, tick_id) AS close_price, sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS ticks
FROM real_ticks
GROUP BY ALL
