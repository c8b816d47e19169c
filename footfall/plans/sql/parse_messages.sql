SELECT msg_offset, itemid, visitorid, event,
    CASE WHEN abs(transactionid) < pow(2, 53) AND transactionid = floor(transactionid)
        THEN TRY_CAST(transactionid AS BIGINT) END AS transactionid,
    millis AS "timestamp", event_ts
FROM {{messages}}
