-- uses: platform_days
WITH windows AS (
    SELECT *, list(mean) OVER (PARTITION BY ticker, platform ORDER BY trade_date ROWS 6 PRECEDING) AS means
    FROM platform_days
    WHERE platform <> 'news' AND scored > 0
)
SELECT ticker, platform, trade_date AS post_date, mean AS sentiment_mean, spread AS sentiment_std, scored AS post_count,
    (mean - list_avg(means)) / list_stddev_samp(means) AS sentiment_z, abs(sentiment_z) - 2 > 1e-9 AS is_anomaly
FROM windows
WHERE scored >= 2 AND len(means) = 7 AND list_max(means) - list_min(means) >= 1e-9
