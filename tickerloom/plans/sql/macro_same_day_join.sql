-- uses: usable_bars, macro_wide_table
SELECT ticker, trade_date, close_price, macro_wide_table.* EXCLUDE (obs_date)
FROM usable_bars LEFT JOIN macro_wide_table ON obs_date = trade_date
