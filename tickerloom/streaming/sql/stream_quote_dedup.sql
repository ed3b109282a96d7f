WITH quotes AS (SELECT DISTINCT *, TRY_CAST(replace(change_percent, '%', '') AS DOUBLE) AS number FROM quote_ticks)
SELECT tick_id, symbol, quoted_at, price, if(isfinite(number), number, NULL) AS change_pct, volume,
    simulated IS TRUE AS simulated, epoch_us(received_at) - epoch_us(quoted_at) > 600000000 AS is_late
FROM quotes
