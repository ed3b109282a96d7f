WITH matches AS (
    SELECT collection_name, count(*) AS documents,
        [regexp_extract(collection_name, pattern, 1)
            FOR pattern IN ['^stock_data\.(.+)$', '^stock_data_(.+)$', '^(.+)_stock_data$', '^(.+)_stock$']] AS names,
        list_position([name <> '' FOR name IN names], true) AS priority
    FROM store_documents
    GROUP BY collection_name
)
SELECT upper(names[priority]) AS ticker, collection_name, priority, documents,
    count(*) OVER (PARTITION BY ticker) AS candidates
FROM matches
WHERE priority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY priority, collection_name DESC) = 1
