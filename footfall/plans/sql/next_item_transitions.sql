WITH moves AS (
    SELECT visitorid, lag(itemid) OVER (PARTITION BY visitorid ORDER BY ts, itemid) AS from_item, itemid AS to_item
    FROM {{actions}}
    WHERE event = 'view'
)
SELECT from_item, to_item, count(*) AS n_moves, count(DISTINCT visitorid) AS n_visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS share
FROM moves
WHERE from_item <> to_item
GROUP BY from_item, to_item
