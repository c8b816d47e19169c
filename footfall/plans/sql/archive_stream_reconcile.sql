WITH archived AS (SELECT DISTINCT visitorid, "timestamp" AS ts, true AS in_archive FROM raw_events),
sent AS (SELECT DISTINCT visitorid, event_ts AS ts, true AS in_topic FROM {{messages}})
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
    count(*) FILTER (in_archive AND in_topic) AS in_both,
    count(*) FILTER (in_topic IS NULL) AS only_archive,
    count(*) FILTER (in_archive IS NULL) AS only_topic
FROM archived FULL JOIN sent USING (visitorid, ts)
WHERE visitorid IS NOT NULL AND ts IS NOT NULL
GROUP BY hour_start
