-- uses: usable_bars
WITH windows AS (
    SELECT ticker, trade_date,
        list(close_price / previous_close - 1) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING) AS moves
    FROM usable_bars
)
SELECT ticker, trade_date, abs(moves[-1] - list_avg(moves)) / list_stddev_samp(moves) AS anomaly_score,
    anomaly_score - 3 > 1e-9 AS is_anomaly
FROM windows
WHERE list_count(moves) = 20 AND list_unique(moves) > 1
