-- The frequent itemsets of the table `baskets` (distinct visitorid, itemid), grown one item at a time.
WITH RECURSIVE
total AS (SELECT count(*) AS n_baskets FROM (SELECT DISTINCT visitorid FROM baskets)),
held AS (
    SELECT visitorid, [itemid] AS items
    FROM baskets
    WHERE itemid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY itemid) * 200 >= (SELECT n_baskets FROM total)
    UNION ALL
    SELECT held.visitorid, list_append(held.items, baskets.itemid)
    FROM held JOIN baskets ON baskets.visitorid IS NOT DISTINCT FROM held.visitorid AND baskets.itemid > held.items[-1]
    QUALIFY count(*) OVER (PARTITION BY held.items, baskets.itemid) * 200 >= (SELECT n_baskets FROM total)
)
SELECT items, count(*) AS freq, count(*) / (SELECT n_baskets FROM total) AS support
FROM held
GROUP BY items
