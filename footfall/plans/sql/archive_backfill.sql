SELECT itemid, visitorid, event, transactionid, event_ts AS "timestamp"
FROM {{exported_events}} AS exported
WHERE visitorid IS NOT NULL AND event_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM raw_events
    WHERE raw_events.visitorid = exported.visitorid AND raw_events."timestamp" = exported.event_ts
)
QUALIFY row_number() OVER (PARTITION BY visitorid, event_ts ORDER BY file_name, position) = 1
