SELECT event, count(*) AS count FROM raw_events GROUP BY event
