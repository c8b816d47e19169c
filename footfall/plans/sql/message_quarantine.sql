SELECT msg_offset,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN millis IS NULL THEN 'bad_time'
        WHEN coalesce(visitorid, '') = '' THEN 'no_visitor'
        WHEN coalesce(itemid, '') = '' THEN 'no_item'
        WHEN coalesce(event, '') NOT IN ('view', 'addtocart', 'transaction') THEN 'unknown_event'
    END AS reason,
    payload
FROM {{messages}}
WHERE reason IS NOT NULL
