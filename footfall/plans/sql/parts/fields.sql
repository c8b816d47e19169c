-- The event fields of the column `body` (a JSON object or null) in the table `objects`.
SELECT *, make_timestamptz(millis * 1000) AS event_ts
FROM (
    SELECT
        *,
        json_extract_string(body, '$.itemid') AS itemid,
        json_extract_string(body, '$.visitorid') AS visitorid,
        json_extract_string(body, '$.event') AS event,
        CASE WHEN json_type(body, '$.transactionid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(body, '$.transactionid') AS DOUBLE) END AS transactionid,
        CASE WHEN regexp_full_match(json_extract_string(body, '$.timestamp'), '[0-9]{1,13}')
            THEN nullif(TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT), 0) END AS millis
    FROM objects
)
