WITH RECURSIVE
firsts AS (SELECT visitorid, itemid, min(ts) AS ts FROM {{actions}} WHERE event = 'view' GROUP BY ALL),
needed AS (SELECT greatest(3, (count(DISTINCT visitorid) + 999) // 1000) AS n FROM firsts),
frequent AS (SELECT * FROM firsts QUALIFY count(*) OVER (PARTITION BY itemid) >= (SELECT n FROM needed)),
followed AS (
    SELECT visitorid, [itemid] AS items, ts FROM frequent
    UNION ALL
    SELECT followed.visitorid, list_append(followed.items, frequent.itemid), frequent.ts
    FROM followed JOIN frequent ON frequent.visitorid = followed.visitorid AND frequent.ts > followed.ts
    WHERE len(followed.items) < 4
    QUALIFY count(*) OVER (PARTITION BY followed.items, frequent.itemid) >= (SELECT n FROM needed)
)
SELECT array_to_string(items, '>') AS path, len(items)::INT AS n_items, count(*) AS n_visitors
FROM followed
WHERE len(items) > 1
GROUP BY items
