-- The events with a visitor and a time, each with the number of its visit.
SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY visitorid ORDER BY "timestamp") AS visit
FROM (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER in_order AS pause
    FROM raw_events
    WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW in_order AS (PARTITION BY visitorid ORDER BY "timestamp")
)
