-- uses: usable_bars
WITH aged AS (SELECT *, max(trade_date) OVER () - trade_date <= 90 AS is_recent FROM usable_bars)
SELECT ticker, trade_date, close_price, volume,
    CASE WHEN bar_count < 30 THEN 'all' WHEN bool_or(is_recent) OVER (PARTITION BY ticker) THEN 'window'
        ELSE 'latest' END AS picked_by
FROM aged
QUALIFY CASE picked_by WHEN 'all' THEN true WHEN 'window' THEN is_recent ELSE bar_count - bar_no < 90 END
