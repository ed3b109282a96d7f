-- uses: usable_bars
WITH histories AS (
    SELECT ticker, list(trade_date ORDER BY trade_date) AS days FROM usable_bars WHERE bar_count >= 6 GROUP BY ticker
)
SELECT ticker, fold, len(days) - (6 - fold) * (len(days) // 6) AS train_rows, len(days) // 6 AS test_rows,
    days[1] AS train_start, days[train_rows] AS train_end,
    days[train_rows + 1] AS test_start, days[train_rows + test_rows] AS test_end
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM histories)
