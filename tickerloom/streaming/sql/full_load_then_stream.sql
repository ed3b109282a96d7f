-- uses: price_file_load, bar_store_upsert, macro_ingest, tweet_ingest, reddit_ingest, news_ingest
-- uses: decoded_messages, message_fields, streamed_bar_fields, stream_indicator_upsert
WITH streamed_series AS (
    SELECT stated_subject AS indicator_code, day AS obs_date,
        bool_or(name = 'value') AS is_set, arg_max_null(number, place) FILTER (name = 'value') AS last_number
    FROM decoded_messages JOIN message_fields USING (place)
    WHERE prefix = 'economic_indicators_' AND day IS NOT NULL AND stated_subject IS NOT NULL
    GROUP BY ALL
), posts AS (
    SELECT 'twitter' AS store_name, ticker, outcome FROM tweet_ingest
    UNION ALL SELECT 'reddit', ticker, outcome FROM reddit_ingest
    UNION ALL SELECT 'news', ticker, outcome FROM news_ingest
), post_documents AS (
    SELECT DISTINCT regexp_extract(prefix, 'twitter|reddit|news') AS store_name, lower(subject) AS about, day,
        if(day IS NULL, place, NULL)
    FROM decoded_messages
    WHERE body IS NOT NULL AND store_name <> ''
), stored(store_name, subject, day, loaded, matched, amount) AS (
    SELECT 'bars', ticker, trade_date, outcome IS NOT NULL, messages IS NOT NULL,
        if(map_contains(fields, 'close'), fields['close'], close_price)
    FROM bar_store_upsert FULL JOIN streamed_bar_fields USING (ticker, trade_date)
    UNION ALL SELECT 'indicators', ticker, trade_date, file_id IS NOT NULL, is_sent, NULL
    FROM price_file_load FULL JOIN (SELECT *, true AS is_sent FROM stream_indicator_upsert) USING (ticker, trade_date)
    UNION ALL SELECT 'economic', indicator_code, obs_date, outcome IS NOT NULL, is_set IS NOT NULL,
        if(is_set, last_number, obs_value)
    FROM macro_ingest FULL JOIN streamed_series USING (indicator_code, obs_date)
    UNION ALL SELECT store_name, ticker, NULL, true, false, NULL
    FROM posts WHERE outcome <> 'inserted' OR ticker IN (SELECT ticker FROM price_file_load)
    UNION ALL SELECT store_name, upper(about), NULL, false, true, NULL FROM post_documents
)
SELECT store_name, subject, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (loaded AND matched) AS updated_rows,
    count(*) FILTER (NOT loaded) AS added_rows, arg_max_null(amount, day) AS latest_value
FROM stored
GROUP BY ALL
