-- uses: latest_price_lines
WITH stored AS (
    SELECT ticker, trade_date, {
        open_price: if(isfinite(open_price), open_price, NULL),
        high_price: if(isfinite(high_price), high_price, NULL),
        low_price: if(isfinite(low_price), low_price, NULL),
        close_price: if(isfinite(close_price), close_price, NULL),
        volume: volume
    } AS earlier
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
), merged AS (
    SELECT ticker, trade_date, earlier, header, {
        open_price: if('open' IN header, open_price, earlier.open_price),
        high_price: if('high' IN header, high_price, earlier.high_price),
        low_price: if('low' IN header, low_price, earlier.low_price),
        close_price: if('close' IN header, close_price, earlier.close_price),
        volume: if('volume' IN header, volume, earlier.volume)
    } AS later
    FROM stored FULL JOIN latest_price_lines USING (ticker, trade_date)
)
SELECT ticker, trade_date, later.*,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN header IS NULL THEN 'untouched'
        WHEN earlier IS DISTINCT FROM later THEN 'modified' ELSE 'unchanged' END AS outcome
FROM merged
