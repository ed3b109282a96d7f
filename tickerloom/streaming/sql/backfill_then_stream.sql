-- uses: price_file_load, streamed_bar_fields
SELECT ticker, trade_date,
    if(map_contains(fields, 'open'), fields['open'], open_price) AS open_price,
    if(map_contains(fields, 'high'), fields['high'], high_price) AS high_price,
    if(map_contains(fields, 'low'), fields['low'], low_price) AS low_price,
    if(map_contains(fields, 'close'), fields['close'], close_price) AS close_price,
    if(map_contains(fields, 'volume'), trunc(fields['volume'])::BIGINT, volume) AS volume,
    CASE WHEN messages IS NULL THEN 'batch' WHEN file_id IS NULL THEN 'stream' ELSE 'both' END AS origin
FROM price_file_load FULL JOIN streamed_bar_fields USING (ticker, trade_date)
