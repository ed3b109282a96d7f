-- uses: usable_bars
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
FROM usable_bars
WHERE bar_count - bar_no < 30
