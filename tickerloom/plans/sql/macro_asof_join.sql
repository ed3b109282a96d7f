-- uses: usable_bars, macro_wide_table
WITH known AS (
    SELECT trade_date, arg_max(COLUMNS(* EXCLUDE (trade_date, obs_date)), obs_date)
    FROM (SELECT DISTINCT trade_date FROM usable_bars) LEFT JOIN macro_wide_table ON obs_date <= trade_date
    GROUP BY trade_date
)
SELECT * FROM (SELECT ticker, trade_date, close_price FROM usable_bars) JOIN known USING (trade_date)
