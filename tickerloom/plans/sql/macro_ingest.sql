-- uses: answer_items
WITH fetched AS (
    SELECT subject AS indicator_code, TRY_CAST(item ->> 'date' AS DATE) AS obs_date,
        TRY_CAST(item ->> 'value' AS DOUBLE) AS number, place
    FROM answer_items
    WHERE feed = 'macro' AND regexp_full_match(item ->> 'date', '\d{4}-\d\d-\d\d') AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicator_code, obs_date ORDER BY place DESC) = 1
)
SELECT indicator_code, obs_date,
    CASE WHEN place IS NULL THEN obs_value WHEN isfinite(number) THEN number END AS obs_value,
    CASE WHEN place IS NULL THEN 'untouched' WHEN is_stored THEN 'matched' ELSE 'inserted' END AS outcome
FROM fetched FULL JOIN (SELECT *, true AS is_stored FROM macro_observations) USING (indicator_code, obs_date)
