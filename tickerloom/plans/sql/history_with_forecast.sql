-- uses: usable_bars, trend_forecast
WITH series AS (
    SELECT ticker, trade_date AS series_date, 'history' AS kind, (bar_no - bar_count)::INTEGER AS day_no,
        close_price AS price
    FROM usable_bars
    WHERE bar_count - bar_no < 30
    UNION ALL SELECT ticker, forecast_date, 'forecast', day_no, predicted_price FROM trend_forecast
)
SELECT series.*, 100 * (price / last_close - 1) AS change_pct
FROM series JOIN (SELECT DISTINCT ticker, last_close FROM trend_forecast) USING (ticker)
