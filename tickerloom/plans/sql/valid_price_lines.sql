-- Every valid line of the price files, with its file's header.
WITH files AS (
    SELECT file_id, upper(regexp_replace(file_name, '_stock_data\.csv$', '')) AS ticker,
        regexp_split_to_array(csv_text, '\r?\n') AS lines,
        [lower(regexp_replace(trim(name), '^\d+\. ', '')) FOR name IN string_split(lines[1], ',')] AS header
    FROM price_files
), split AS (
    SELECT file_id, ticker, header, line_no, [trim(cell) FOR cell IN string_split(line, ',')] AS cells,
        [if(isfinite(TRY_CAST(cell AS DOUBLE)), TRY_CAST(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers
    FROM (SELECT file_id, ticker, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), typed AS (
    SELECT ticker, TRY_CAST(cells[list_position(header, 'date')] AS DATE) AS trade_date,
        numbers[list_position(header, 'open')] AS open_price,
        numbers[list_position(header, 'high')] AS high_price,
        numbers[list_position(header, 'low')] AS low_price,
        numbers[list_position(header, 'close')] AS close_price,
        TRY_CAST(trunc(numbers[list_position(header, 'volume')]) AS BIGINT) AS volume,
        file_id, line_no, header
    FROM split
    WHERE line_no > 1 AND len(cells) = len(header)
        AND regexp_full_match(cells[list_position(header, 'date')], '\d{4}-\d\d-\d\d')
)
SELECT * FROM typed WHERE trade_date IS NOT NULL AND close_price > 0
