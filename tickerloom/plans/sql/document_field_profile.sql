-- uses: document_fields
WITH profile AS (
    SELECT name AS field_name, replace(lower(trim(regexp_replace(name, '^\d+\. ', ''))), ' ', '_') AS clean_name,
        count(*) AS documents, count(DISTINCT collection_name) AS collections,
        count(*) FILTER (is_null) AS null_values, count(*) FILTER (is_number) AS number_values,
        bool_or(is_number) AND bool_and(is_number OR is_null) AS is_numeric
    FROM document_fields
    GROUP BY name
)
SELECT *, count(*) OVER (PARTITION BY clean_name) > 1 AS name_clash FROM profile
