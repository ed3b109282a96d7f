-- uses: real_ticks
SELECT symbol, to_timestamp(floor(epoch(quoted_at) / 300) * 300) AS window_start,
    first(price ORDER BY quoted_at, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY quoted_at, tick_id) AS close_price, sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS ticks
FROM real_ticks
WHERE NOT is_late
GROUP BY ALL
