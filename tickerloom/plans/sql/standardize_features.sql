-- uses: next_close_training_set
WITH cells AS (
    UNPIVOT next_close_training_set ON COLUMNS(* EXCLUDE (ticker, trade_date, target, split)) INTO NAME feature VALUE x
), scaling AS (
    SELECT ticker, feature, avg(x) AS mean, stddev_samp(x) AS spread, max(x) - min(x) >= 1e-9 AS varies
    FROM cells
    WHERE split = 'train'
    GROUP BY ALL
    HAVING count(*) >= 2
)
PIVOT (SELECT *, if(varies, (x - mean) / spread, 0) AS scaled FROM cells JOIN scaling USING (ticker, feature))
ON feature IN ('close_price', 'ma5', 'ma20', 'volatility', 'close_lag1', 'close_lag2', 'price_change',
    'price_change_pct', 'volume_ma5', 'volume_ratio', 'avg_sentiment', 'sentiment_count')
USING max(scaled)
GROUP BY ticker, trade_date, split
