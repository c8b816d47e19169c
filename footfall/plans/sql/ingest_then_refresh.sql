SELECT event, itemid, count(*)::INT AS total_count,
    (row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid))::INT AS rank
FROM (SELECT event, itemid FROM raw_events UNION ALL SELECT event, itemid FROM {{kept_messages}})
WHERE event IS NOT NULL AND itemid IS NOT NULL
GROUP BY event, itemid
QUALIFY rank <= 10
