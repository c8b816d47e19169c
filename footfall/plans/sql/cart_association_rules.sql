WITH baskets AS (SELECT DISTINCT visitorid, itemid FROM raw_events WHERE event IN ('addtocart', 'transaction'))
SELECT antecedent, consequent, support, confidence, lift FROM {{rules}}
