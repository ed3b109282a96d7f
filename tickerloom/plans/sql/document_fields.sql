-- The top-level fields of the well-formed documents, each read as a string, a number and a time where it is one.
WITH objects AS (
    SELECT doc_id, collection_name, if(json_valid(doc_json), doc_json, NULL)::JSON AS body FROM store_documents
), fields AS (
    SELECT doc_id, collection_name, name, json_type(body, '/' || name) AS kind, body ->> ('/' || name) AS content
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS name FROM objects)
)
SELECT doc_id, collection_name, name, kind = 'NULL' AS is_null, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
    if(kind = 'VARCHAR', content, NULL) AS string,
    if(isfinite(TRY_CAST(content AS DOUBLE)), TRY_CAST(content AS DOUBLE), NULL) AS number,
    CASE WHEN is_number THEN to_timestamp(number)
        WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN timezone('UTC', TRY_CAST(content AS TIMESTAMP))
        WHEN regexp_matches(content, '^\d{4}-\d\d-\d\d[T ]') THEN TRY_CAST(content AS TIMESTAMPTZ) END AS instant
FROM fields
