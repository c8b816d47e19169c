WITH baskets AS {{purchases}},
frequent AS {{itemsets}}
SELECT array_to_string(small.items, ',') AS items, len(small.items)::INT AS n_items, small.freq,
    count(large.freq) = 0 AS maximal
FROM frequent AS small
LEFT JOIN frequent AS large ON len(large.items) > len(small.items) AND list_has_all(large.items, small.items)
GROUP BY small.items, small.freq
HAVING coalesce(max(large.freq), 0) < small.freq
