-- Per ticker and day, the last valid line of the latest price file.
-- uses: valid_price_lines
SELECT * EXCLUDE (line_no)
FROM valid_price_lines
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1
