WITH favourites AS (
    SELECT visitorid, itemid AS top_item
    FROM raw_events
    WHERE itemid IS NOT NULL
    GROUP BY visitorid, itemid
    QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY count(*) DESC, itemid) = 1
)
SELECT visitorid, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    count(DISTINCT timezone('UTC', "timestamp")::DATE) AS active_days,
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    count(DISTINCT transactionid) FILTER (event = 'transaction' AND NOT isnan(transactionid)) AS n_orders,
    count(DISTINCT itemid) AS n_items,
    top_item
FROM raw_events LEFT JOIN favourites USING (visitorid)
WHERE visitorid IS NOT NULL
GROUP BY visitorid, top_item
