WITH actions AS {{actions}}
SELECT seen.itemid,
    count(DISTINCT seen.visitorid) AS viewed,
    count(DISTINCT cart.visitorid) AS carted,
    count(DISTINCT sale.visitorid) AS bought,
    carted / viewed * 100 AS view_to_cart_rate,
    coalesce(bought / nullif(carted, 0) * 100, 0) AS cart_to_transaction_rate
FROM actions AS seen
LEFT JOIN actions AS cart ON cart.event = 'addtocart'
    AND cart.visitorid = seen.visitorid AND cart.itemid = seen.itemid AND cart.ts >= seen.ts
LEFT JOIN actions AS sale ON sale.event = 'transaction'
    AND sale.visitorid = cart.visitorid AND sale.itemid = cart.itemid AND sale.ts >= cart.ts
WHERE seen.event = 'view'
GROUP BY seen.itemid
