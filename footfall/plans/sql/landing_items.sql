WITH visits AS (
    SELECT first(itemid ORDER BY "timestamp", itemid) FILTER (itemid IS NOT NULL) AS itemid,
        count(DISTINCT "timestamp") AS instants, list(event) AS events
    FROM {{visits}}
    GROUP BY visitorid, visit
)
SELECT itemid, count(*) AS n_sessions,
    count(*) FILTER (instants = 1) AS bounced,
    count(*) FILTER (list_contains(events, 'addtocart')) AS carted,
    count(*) FILTER (list_contains(events, 'transaction')) AS bought,
    bounced / n_sessions * 100 AS bounce_rate
FROM visits
WHERE itemid IS NOT NULL
GROUP BY itemid
