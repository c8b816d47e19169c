WITH bought AS (SELECT * FROM {{purchases}} WHERE visitorid IS NOT NULL AND itemid IS NOT NULL),
buyers AS (SELECT itemid AS item, count(*) AS n FROM bought GROUP BY itemid)
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY n_buyers DESC, partner))::INT AS rank,
    partner, n_buyers, n_buyers / own.n AS confidence,
    n_buyers / own.n * (SELECT count(DISTINCT visitorid) FROM bought) / other.n AS lift
FROM {{partners}}
JOIN buyers AS own ON own.item = itemid
JOIN buyers AS other ON other.item = partner
QUALIFY rank <= 5
