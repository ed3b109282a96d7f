PIVOT (
    SELECT obs_date, lower(indicator_code) AS series, if(isfinite(obs_value), obs_value, NULL) AS obs_value
    FROM macro_observations
    WHERE indicator_code IN ('GDP', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS', 'T10Y2Y', 'DCOILWTICO', 'VIXCLS', 'M2', 'HOUST')
)
ON series IN ('gdp', 'unrate', 'cpiaucsl', 'fedfunds', 't10y2y', 'dcoilwtico', 'vixcls', 'm2', 'houst')
USING max(obs_value)
