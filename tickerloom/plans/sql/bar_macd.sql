-- Each bar with its MACD and signal line, by the plain recurrences.
-- uses: bar_histories
SELECT *, list_reduce(macds, lambda level, x: level + 2 / 10 * (x - level)) AS macd_signal
FROM (
    SELECT *, list(macd) OVER (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS macds
    FROM (
        SELECT *,
            list_reduce(closes, lambda level, x: level + 2 / 13 * (x - level))
            - list_reduce(closes, lambda level, x: level + 2 / 27 * (x - level)) AS macd
        FROM bar_histories
    )
)
