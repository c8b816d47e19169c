WITH baskets AS {{purchases}}
SELECT msg_offset, visitorid, itemid, consequent AS offer, confidence
FROM {{messages}} JOIN {{rules}} ON antecedent_items = [itemid]
WHERE event = 'addtocart'
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY confidence DESC, consequent) = 1
