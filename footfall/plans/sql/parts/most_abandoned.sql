-- The ten carted items with the highest abandonment rate.
SELECT itemid, addtocart::INT AS addtocart, "transaction"::INT AS "transaction",
    abandoned_count::INT AS abandoned_count, abandon_rate
FROM {{abandonment}}
WHERE itemid IS NOT NULL AND addtocart > 0
ORDER BY abandon_rate DESC, abandoned_count DESC, itemid
LIMIT 10
