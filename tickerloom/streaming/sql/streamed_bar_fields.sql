-- Per ticker and day: the number of bar messages, and a map from each field that they had to its last number.
-- uses: decoded_messages, message_fields
WITH latest AS (
    SELECT upper(subject) AS ticker, day AS trade_date, name, arg_max_null(number, place) AS number, count(*) AS sent
    FROM decoded_messages JOIN message_fields USING (place)
    WHERE prefix = 'stock_data_' AND day IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, trade_date, map_from_entries(list((name, number))) AS fields, max(sent) AS messages
FROM latest
GROUP BY ALL
