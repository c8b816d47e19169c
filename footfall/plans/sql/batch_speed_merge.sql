SELECT event, itemid, count(*) FILTER (is_batch) AS batch_count, count(*) FILTER (NOT is_batch) AS speed_count,
    count(*) AS total_count
FROM (
    SELECT event, itemid, true AS is_batch FROM raw_events
    UNION ALL
    SELECT event, itemid, false FROM {{kept_messages}}
    WHERE millis * 1000 > (SELECT coalesce(max(epoch_us("timestamp")), 0) FROM raw_events)
)
WHERE event IS NOT NULL AND itemid IS NOT NULL
GROUP BY event, itemid
