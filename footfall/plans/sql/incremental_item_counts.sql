SELECT event, itemid, count(*) AS total_count, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
    max(CASE
        WHEN "timestamp" < TIMESTAMPTZ '2025-04-14 00:00:00+00' THEN 1
        WHEN "timestamp" < TIMESTAMPTZ '2025-04-21 00:00:00+00' THEN 2
        ELSE 3
    END) AS last_load
FROM raw_events
WHERE event IS NOT NULL AND itemid IS NOT NULL
GROUP BY event, itemid
