-- The top-level fields of the decodable messages, each read as a string, a number and a time where it is one.
-- uses: decoded_messages
WITH fields AS (
    SELECT place, name, json_type(body, '/' || name) AS field_kind, body ->> ('/' || name) AS content
    FROM (SELECT *, unnest(json_keys(body)) AS name FROM decoded_messages)
)
SELECT place, name, if(field_kind = 'VARCHAR', content, NULL) AS string,
    if(field_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(content AS DOUBLE), NULL) AS number,
    CASE WHEN number IS NOT NULL THEN to_timestamp(number)
        WHEN regexp_full_match(string, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN timezone('UTC', TRY_CAST(string AS TIMESTAMP))
        WHEN regexp_matches(string, '^\d{4}-\d\d-\d\d[T ]') THEN TRY_CAST(string AS TIMESTAMPTZ) END AS instant
FROM fields
