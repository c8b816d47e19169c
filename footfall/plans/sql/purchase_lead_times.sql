WITH actions AS {{actions}}
SELECT sale.visitorid, sale.itemid, sale.ts AS bought_at,
    min(earlier.ts) FILTER (earlier.event = 'view') AS first_viewed_at,
    max(earlier.ts) FILTER (earlier.event = 'addtocart') AS carted_at,
    count(*) FILTER (earlier.event = 'view') AS n_views,
    (epoch_us(sale.ts) - epoch_us(carted_at)) / 1e6 AS cart_seconds
FROM actions AS sale
JOIN actions AS earlier ON earlier.visitorid = sale.visitorid AND earlier.itemid = sale.itemid AND earlier.ts <= sale.ts
WHERE sale.event = 'transaction'
GROUP BY sale.visitorid, sale.itemid, sale.ts
