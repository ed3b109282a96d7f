-- Each quote once, if it has a usable price and was not made up.
SELECT DISTINCT tick_id, symbol, quoted_at, price, volume,
    epoch_us(received_at) - epoch_us(quoted_at) > 600000000 AS is_late
FROM quote_ticks
WHERE isfinite(price) AND price > 0 AND simulated IS NOT TRUE
