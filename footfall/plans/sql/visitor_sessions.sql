SELECT visitorid, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_events,
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    count(DISTINCT itemid) AS n_items
FROM {{visits}}
GROUP BY visitorid, visit
