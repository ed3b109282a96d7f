WITH known AS (
    SELECT bar_id, ticker, trade_date, if(isfinite(COLUMNS('_price|volume')), COLUMNS('_price|volume')::DOUBLE, NULL)
    FROM daily_bars
)
SELECT bar_id, ticker, trade_date,
    coalesce(COLUMNS('_price|volume'), avg(COLUMNS('_price|volume')) OVER (PARTITION BY ticker), 0),
    (5 - list_count([open_price, high_price, low_price, close_price, volume]))::INTEGER AS imputed_values
FROM known
