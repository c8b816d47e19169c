WITH messages AS (SELECT * FROM {{messages}} WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND millis IS NOT NULL)
SELECT cart.visitorid, cart.itemid, cart.event_ts AS carted_at, min(sale.event_ts) AS bought_at,
    bought_at IS NULL AS abandoned
FROM messages AS cart
LEFT JOIN messages AS sale
    ON sale.event = 'transaction' AND sale.visitorid = cart.visitorid AND sale.itemid = cart.itemid
    AND sale.millis BETWEEN cart.millis AND cart.millis + 1800000
WHERE cart.event = 'addtocart'
GROUP BY cart.visitorid, cart.itemid, cart.event_ts
