WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS size
    FROM (
        SELECT DISTINCT visitorid, itemid FROM raw_events
        WHERE event = 'view' AND visitorid IS NOT NULL AND itemid IS NOT NULL
    )
    QUALIFY size >= 5
)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.visitorid = b.visitorid AND a.itemid < b.itemid
GROUP BY a.itemid, b.itemid, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
