-- uses: bar_histories
WITH windows AS (SELECT * REPLACE (closes[-5:] AS closes, volumes[-5:] AS volumes) FROM bar_histories)
SELECT ticker, trade_date, close_price, volume,
    close_price / previous_close - 1 AS close_change, volume / volumes[4] - 1 AS volume_change,
    (close_price - list_avg(closes)) / list_stddev_samp(closes) AS close_z,
    (volume - list_avg(volumes)) / list_stddev_samp(volumes) AS volume_z
FROM windows
WHERE list_count(volumes) = 5 AND volumes[4] <> 0 AND list_unique(closes) > 1 AND list_unique(volumes) > 1
