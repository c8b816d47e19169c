SELECT event, time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, count(*)::INT AS count
FROM {{kept_messages}}
WHERE event IS NOT NULL AND event_ts IS NOT NULL
GROUP BY event, window_start
