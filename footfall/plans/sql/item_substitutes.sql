WITH actions AS {{actions}},
purchases AS (FROM actions WHERE event = 'transaction'),
passed_over AS (FROM actions ANTI JOIN purchases USING (visitorid, itemid) WHERE event = 'view'),
switches AS (
    SELECT seen.visitorid, seen.itemid, first(purchases.itemid ORDER BY purchases.ts, purchases.itemid) AS substitute
    FROM passed_over AS seen
    JOIN purchases ON purchases.visitorid = seen.visitorid
        AND purchases.ts BETWEEN seen.ts AND seen.ts + INTERVAL 1 HOUR
    GROUP BY seen.visitorid, seen.itemid, seen.ts
),
counted AS (SELECT itemid, substitute, count(DISTINCT visitorid) AS n_visitors FROM switches GROUP BY ALL)
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY n_visitors DESC, substitute))::INT AS rank,
    substitute, n_visitors
FROM counted
QUALIFY rank <= 3
