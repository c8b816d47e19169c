WITH actions AS {{actions}}
SELECT visitorid, itemid, count(*) AS n_adds, min(ts) AS first_added, max(ts) AS last_added
FROM actions AS cart
WHERE event = 'addtocart' AND NOT EXISTS (
    SELECT 1 FROM actions AS sale
    WHERE sale.event = 'transaction'
        AND sale.visitorid = cart.visitorid AND sale.itemid = cart.itemid AND sale.ts >= cart.ts
)
GROUP BY ALL
