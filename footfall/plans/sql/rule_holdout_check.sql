WITH periods AS (
    SELECT DISTINCT visitorid, itemid, "timestamp" < TIMESTAMPTZ '2025-04-14 00:00:00+00' AS is_earlier
    FROM raw_events
    WHERE event = 'transaction'
),
baskets AS (SELECT visitorid, itemid FROM periods WHERE is_earlier),
later AS (SELECT list(itemid) AS items FROM periods WHERE NOT is_earlier GROUP BY visitorid)
SELECT antecedent, consequent, confidence,
    count(items) AS later_baskets,
    count(*) FILTER (list_contains(items, consequent)) AS later_hits,
    later_hits / nullif(later_baskets, 0) AS later_confidence
FROM {{rules}} LEFT JOIN later ON list_has_all(items, antecedent_items)
GROUP BY antecedent, consequent, confidence
