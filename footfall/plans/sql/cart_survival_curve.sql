WITH actions AS {{actions}},
carts AS (
    SELECT cart.ts, min(purchase.ts) AS bought_at
    FROM (FROM actions WHERE event = 'addtocart') AS cart
    LEFT JOIN (FROM actions WHERE event = 'transaction') AS purchase
        ON purchase.visitorid = cart.visitorid AND purchase.itemid = cart.itemid AND purchase.ts >= cart.ts
    GROUP BY cart.visitorid, cart.itemid, cart.ts
),
aged AS (
    SELECT bought_at,
        (epoch_us(coalesce(bought_at, (SELECT max("timestamp") FROM raw_events))) - epoch_us(ts)) // 3600000000 AS age
    FROM carts
),
sales AS (SELECT age AS hour, count(*) AS bought FROM aged WHERE bought_at IS NOT NULL GROUP BY age),
hours AS (
    SELECT hour::INT AS hour, (SELECT count(*) FROM aged WHERE age >= sales.hour) AS open_carts, bought FROM sales
)
SELECT *, product(1 - bought / open_carts) OVER (ORDER BY hour) AS still_open FROM hours
