-- Each element of the list in a successful, well-formed answer; a greater `place` means later.
WITH answers AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM api_responses WHERE http_status = 200
), lists AS (
    SELECT *, CASE
        WHEN feed = 'reddit' THEN body -> '$.data.children[*].data'
        WHEN feed = 'twitter' THEN body -> '$.data[*]'
        WHEN feed = 'macro' THEN body -> '$.observations[*]'
        WHEN feed = 'news' AND (body ->> 'status') = 'ok' THEN body -> '$.articles[*]' END AS items
    FROM answers
)
SELECT feed, subject, channel, fetched_at, unnest(items) AS item, [response_id, generate_subscripts(items, 1)] AS place
FROM lists
