WITH baskets AS {{purchases}},
bought AS (SELECT visitorid, list(itemid) AS items FROM baskets WHERE visitorid IS NOT NULL GROUP BY visitorid)
SELECT visitorid, consequent AS itemid, count(*) AS n_rules, max(confidence) AS confidence
FROM bought JOIN {{rules}} ON list_has_all(items, antecedent_items) AND NOT list_contains(items, consequent)
GROUP BY ALL
