-- uses: latest_price_lines
SELECT * EXCLUDE (header) FROM latest_price_lines
