-- Cart adds, purchases and abandonment of every item.
SELECT *, addtocart - "transaction" AS abandoned_count,
    CASE WHEN addtocart > 0 THEN (addtocart - "transaction") / addtocart ELSE 0 END AS abandon_rate
FROM (
    SELECT itemid,
        count(*) FILTER (event = 'addtocart') AS addtocart,
        count(*) FILTER (event = 'transaction') AS "transaction"
    FROM raw_events
    GROUP BY itemid
)
