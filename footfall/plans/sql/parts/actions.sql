-- Distinct events whose visitor, item and time are known.
SELECT DISTINCT visitorid, itemid, event, "timestamp" AS ts
FROM raw_events
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND "timestamp" IS NOT NULL
