WITH answers AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON -> 'Global Quote' AS quote
    FROM api_responses
    WHERE feed = 'quote' AND http_status = 200
)
SELECT response_id, 'stock_data_' || lower(subject) AS topic, subject AS symbol, fetched_at AS quoted_at,
    TRY_CAST(coalesce(quote ->> '/05. price', '0') AS DOUBLE) AS price,
    TRY_CAST(coalesce(quote ->> '/09. change', '0') AS DOUBLE) AS price_change,
    TRY_CAST(replace(coalesce(quote ->> '/10. change percent', '0'), '%', '') AS DOUBLE) AS change_pct,
    TRY_CAST(regexp_extract(coalesce(quote ->> '/06. volume', '0'), '^[+-]?\d+$') AS BIGINT) AS volume
FROM answers
WHERE len(json_keys(quote)) > 0 AND isfinite(price) AND isfinite(price_change) AND volume IS NOT NULL
