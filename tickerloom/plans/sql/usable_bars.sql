-- One bar per ticker and day: the last write with a finite, positive close. bar_no counts a ticker's bars from 1.
SELECT *,
    row_number() OVER days AS bar_no,
    count(*) OVER (PARTITION BY ticker) AS bar_count,
    lag(close_price) OVER days AS previous_close
FROM (
    SELECT ticker, trade_date,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        close_price, volume
    FROM daily_bars
    WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
)
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
