SELECT "timestamp"::DATE AS day, event, itemid, count(*) AS total_count,
    coalesce(day < DATE '2025-03-31', false) AS expired
FROM raw_events
GROUP BY day, event, itemid
