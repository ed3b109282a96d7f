-- uses: technical_chart_series
SELECT ticker, trade_date, close_price, bb_lower, ma20 AS bb_middle, bb_upper,
    if(close_price > bb_upper, 'above', 'below') AS side
FROM technical_chart_series
WHERE greatest(close_price - bb_upper, bb_lower - close_price) > 1e-9
