-- All items of each event, ranked by their rows.
SELECT event, itemid, count(*) AS total_count,
    row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid) AS rank
FROM raw_events
WHERE event IS NOT NULL AND itemid IS NOT NULL
GROUP BY event, itemid
