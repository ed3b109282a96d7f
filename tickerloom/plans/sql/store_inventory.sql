-- uses: document_fields
WITH documents AS (
    SELECT doc_id, list(name) AS names, make_timestamp(epoch_us(arg_min(instant, list_position(
        ['date', 'Date', 'created_utc', 'post_date', 'created_at', 'published_at', 'timestamp'], name)))) AS moment
    FROM document_fields
    GROUP BY doc_id
)
SELECT collection_name,
    if(regexp_matches(collection_name, '^(stock_data|economic_indicators|reddit_data|twitter_data|news_data)\.'),
        split_part(collection_name, '.', 1), 'other') AS folder,
    if(folder = 'other', NULL, upper(collection_name[len(folder) + 2:])) AS ticker,
    count(*) AS documents,
    count(*) FILTER (json_type(if(json_valid(doc_json), doc_json, 'null')) <> 'OBJECT') AS broken_documents,
    min(moment::DATE) AS oldest_date, max(moment::DATE) AS newest_date,
    (newest_date - oldest_date)::INTEGER AS span_days,
    list_sort(list_distinct(flatten(list(names)))) AS field_names
FROM store_documents LEFT JOIN documents USING (doc_id)
GROUP BY collection_name
