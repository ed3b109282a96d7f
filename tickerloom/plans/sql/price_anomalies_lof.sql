-- uses: price_anomaly_features
WITH scaled AS (
    SELECT ticker, trade_date, coalesce(
        (COLUMNS('close|volume') - avg(COLUMNS('close|volume')) OVER own)
        / nullif(stddev_pop(COLUMNS('close|volume')) OVER own, 0), 0)
    FROM price_anomaly_features
    WINDOW own AS (PARTITION BY ticker)
), points AS (
    SELECT ticker, trade_date, [close_price, volume, close_change, volume_change, close_z, volume_z] AS point FROM scaled
), neighbours AS (
    SELECT a.ticker, a.trade_date, b.trade_date AS other, list_distance(a.point, b.point) AS distance
    FROM points a JOIN points b ON a.ticker = b.ticker AND a.trade_date <> b.trade_date
    QUALIFY row_number() OVER (PARTITION BY a.ticker, a.trade_date ORDER BY distance, other) <= 20
), radii AS (
    SELECT ticker, trade_date AS other, max(distance) AS radius FROM neighbours GROUP BY ticker, trade_date
), densities AS (
    SELECT ticker, trade_date, 1 / (1e-10 + avg(greatest(distance, radius))) AS density
    FROM neighbours JOIN radii USING (ticker, other)
    GROUP BY ALL
), scores AS (
    SELECT ticker, trade_date, avg(other_density / density) AS anomaly_score
    FROM neighbours JOIN densities USING (ticker, trade_date)
    JOIN densities AS others (ticker, other, other_density) USING (ticker, other)
    GROUP BY ALL
)
SELECT *, anomaly_score - quantile_cont(anomaly_score, 0.95) OVER (PARTITION BY ticker) > 1e-9 AS is_anomaly FROM scores
