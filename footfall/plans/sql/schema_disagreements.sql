WITH messages AS {{messages}}
SELECT msg_offset, 'timestamp' AS field, 'quoted' AS cause, coalesce(millis, 0)::DOUBLE AS value
FROM messages
WHERE regexp_full_match(json_extract(body, '$.timestamp')::VARCHAR, '"[0-9]{1,13}"')
UNION ALL
SELECT msg_offset, 'transactionid',
    CASE WHEN regexp_matches(json_extract_string(body, '$.transactionid'), '[.eE]')
        THEN 'float' ELSE 'overflow' END AS cause,
    transactionid
FROM messages
WHERE transactionid IS NOT NULL AND (cause = 'float' OR transactionid NOT BETWEEN -2147483648 AND 2147483647)
