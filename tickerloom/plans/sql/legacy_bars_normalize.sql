-- uses: document_fields, resolve_bar_collections
WITH typed AS (
    SELECT ticker,
        make_timestamp(epoch_us(arg_min(instant, list_position(['date', 'Date'], name))))::DATE AS trade_date,
        arg_min(number, list_position(['open', 'Open', '1. open'], name)) AS open_price,
        arg_min(number, list_position(['high', 'High', '2. high'], name)) AS high_price,
        arg_min(number, list_position(['low', 'Low', '3. low'], name)) AS low_price,
        arg_min(number, list_position(['close', 'Close', '4. close'], name)) AS close_price,
        max(number) FILTER (name = 'Adj Close') AS adj_close,
        trunc(arg_min(number, list_position(['volume', 'Volume', '5. volume'], name)))::BIGINT AS volume,
        doc_id
    FROM document_fields JOIN resolve_bar_collections USING (collection_name)
    GROUP BY ticker, doc_id
)
SELECT * FROM typed
WHERE trade_date IS NOT NULL AND close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY doc_id DESC) = 1
