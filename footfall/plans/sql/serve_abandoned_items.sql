SELECT (row_number() OVER (ORDER BY abandoned_count DESC, itemid))::INT AS position, * FROM {{most_abandoned}}
