SELECT file_name,
    file_name IN (SELECT file_name FROM {{readable_files}}) AS readable,
    count(position) AS n_events,
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM event_files LEFT JOIN {{exported_events}} USING (file_name)
GROUP BY file_name
