WITH baskets AS {{purchases}},
named AS (SELECT array_to_string(items, ',') AS items, freq::INT AS freq FROM {{itemsets}})
SELECT (row_number() OVER (ORDER BY freq DESC, items))::INT AS position, * FROM named QUALIFY position <= 10
