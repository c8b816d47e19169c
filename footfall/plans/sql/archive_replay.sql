-- Without payload, whose spelling is free.
SELECT itemid, visitorid, event, CASE WHEN isfinite(transactionid) THEN transactionid END AS transactionid,
    epoch_ms(date_trunc('millisecond', "timestamp")) AS "timestamp"
FROM raw_events
