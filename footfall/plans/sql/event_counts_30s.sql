SELECT event, time_bucket(INTERVAL 30 SECOND, "timestamp") AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end, count(*)::INT AS count
FROM raw_events
WHERE event IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY event, window_start
