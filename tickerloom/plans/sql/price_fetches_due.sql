-- uses: valid_price_lines
WITH files AS (
    SELECT upper(regexp_replace(file_name, '_stock_data\.csv$', '')) AS ticker, fetched_at,
        (SELECT max(trade_date) FROM valid_price_lines line WHERE line.file_id = file.file_id) AS last_day
    FROM price_files file
), history AS (
    SELECT ticker, count(*) AS fetches, count(last_day) AS usable_fetches, max(fetched_at) AS last_fetched_at,
        max(fetched_at) FILTER (last_day IS NOT NULL) AS last_usable_at, max(last_day) AS last_trade_date
    FROM files
    GROUP BY ticker
)
SELECT *, (epoch_us(max(last_fetched_at) OVER ()) - epoch_us(last_usable_at)) / 3600e6 AS age_hours,
    coalesce(age_hours >= 24, true) AS is_due
FROM history
