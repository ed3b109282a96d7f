-- Each bar with the lists of its ticker's closes and last 20 volumes up to it, and its 14-bar mean rise and fall.
-- uses: usable_bars
SELECT *,
    list(close_price) OVER (days ROWS UNBOUNDED PRECEDING) AS closes,
    list(volume) OVER (days ROWS 19 PRECEDING) AS volumes,
    if(bar_no >= 14, avg(greatest(close_price - previous_close, 0)) OVER (days ROWS 13 PRECEDING), NULL) AS gain,
    if(bar_no >= 14, avg(greatest(previous_close - close_price, 0)) OVER (days ROWS 13 PRECEDING), NULL) AS loss
FROM usable_bars
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
