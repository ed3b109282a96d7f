-- uses: real_ticks
WITH windows AS (
    SELECT *, list(volume) OVER (PARTITION BY symbol ORDER BY quoted_at, tick_id ROWS 19 PRECEDING) AS volumes
    FROM real_ticks
    WHERE volume IS NOT NULL AND NOT is_late
)
SELECT tick_id, symbol, quoted_at, volume, (volume - list_avg(volumes)) / list_stddev_samp(volumes) AS volume_z
FROM windows
WHERE len(volumes) = 20 AND list_unique(volumes) > 1 AND abs(volume_z) - 3 > 1e-9
