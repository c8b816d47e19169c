SELECT visitorid, coalesce(list(itemid ORDER BY itemid) FILTER (itemid IS NOT NULL), []) AS items,
    count(itemid)::INT AS n_items
FROM {{purchases}}
GROUP BY visitorid
