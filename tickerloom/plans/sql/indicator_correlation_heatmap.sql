-- uses: technical_chart_series
WITH cells AS (
    FROM technical_chart_series UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (ticker, trade_date))))
)
SELECT ticker, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
    if(max(a.x + 0 * b.x) - min(a.x + 0 * b.x) >= 1e-9 AND max(b.x + 0 * a.x) - min(b.x + 0 * a.x) >= 1e-9,
        corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (ticker, trade_date)
WHERE a.name < b.name
GROUP BY ALL
