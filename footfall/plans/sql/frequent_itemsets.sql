WITH baskets AS {{purchases}}
SELECT array_to_string([replace(replace(item, '\', '\\'), ',', '\,') FOR item IN items], ',') AS items,
    freq::INT AS freq
FROM {{itemsets}}
