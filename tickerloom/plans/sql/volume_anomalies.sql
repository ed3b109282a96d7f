-- uses: bar_histories
SELECT ticker, trade_date, volume, list_avg(volumes) AS volume_mean, list_stddev_samp(volumes) AS volume_std,
    (volume - volume_mean) / volume_std AS volume_z, abs(volume_z) - 3 > 1e-9 AS is_anomaly
FROM bar_histories
WHERE list_count(volumes) = 20 AND list_unique(volumes) > 1
