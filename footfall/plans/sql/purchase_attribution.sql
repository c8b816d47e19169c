WITH actions AS {{actions}},
touches AS (
    SELECT seen.itemid, row_number() OVER (path ORDER BY seen.ts, seen.itemid) AS place, count(*) OVER path AS length
    FROM (FROM actions WHERE event = 'transaction') AS purchase
    LEFT JOIN (FROM actions WHERE event = 'view') AS seen
        ON seen.visitorid = purchase.visitorid AND seen.ts BETWEEN purchase.ts - INTERVAL 168 HOURS AND purchase.ts
    WINDOW path AS (PARTITION BY purchase.visitorid, purchase.itemid, purchase.ts)
)
SELECT itemid, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = length) AS last_touch,
    fsum(1 / length) AS linear_credit
FROM touches
GROUP BY itemid
