-- uses: usable_bars, platform_days
WITH moods AS (
    SELECT ticker, platform, bar_no, mean, unnest([0, 1, 5]) AS lead_bars
    FROM usable_bars JOIN platform_days USING (ticker, trade_date)
    WHERE mean IS NOT NULL
), pairs AS (
    SELECT moods.*, close_price / previous_close - 1 AS move
    FROM moods JOIN usable_bars later ON later.ticker = moods.ticker AND later.bar_no = moods.bar_no + lead_bars
    WHERE previous_close IS NOT NULL
)
SELECT ticker, platform, lead_bars, count(*) AS pair_count,
    if(least(max(mean) - min(mean), max(move) - min(move)) >= 1e-9, corr(mean, move), NULL) AS correlation
FROM pairs
GROUP BY ALL
