-- Every message with its event fields.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM event_messages
)
SELECT * FROM {{fields}}
