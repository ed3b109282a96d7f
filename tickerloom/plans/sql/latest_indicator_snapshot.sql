-- uses: technical_chart_series, indicator_signals
SELECT ticker, trade_date, chart.close_price, change_pct, ma20, chart.rsi, chart.macd_hist, rsi_zone, macd_above_signal,
    (max(trade_date) OVER () - trade_date)::INTEGER AS days_behind
FROM technical_chart_series chart JOIN indicator_signals USING (ticker, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
