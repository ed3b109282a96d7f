-- uses: decoded_messages, message_fields
WITH streamed AS (
    SELECT stated_subject AS indicator_code, day AS obs_date, count(DISTINCT place) AS messages,
        bool_or(name = 'value') AS is_set, arg_max_null(number, place) FILTER (name = 'value') AS last_number
    FROM decoded_messages JOIN message_fields USING (place)
    WHERE prefix = 'economic_indicators_' AND day IS NOT NULL AND stated_subject IS NOT NULL
    GROUP BY ALL
)
SELECT indicator_code, obs_date, if(is_set, last_number, obs_value) AS obs_value, coalesce(messages, 0) AS messages
FROM macro_observations FULL JOIN streamed USING (indicator_code, obs_date)
