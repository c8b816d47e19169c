WITH baskets AS {{purchases}}
SELECT 'top10_items' AS view_name, count(*) AS n_rows, coalesce(sum(total_count), 0)::DOUBLE AS total
FROM {{ranked_items}} WHERE rank <= 10
UNION ALL SELECT 'top_abandoned_items', count(*), coalesce(sum(abandoned_count), 0) FROM {{most_abandoned}}
UNION ALL SELECT 'conversion_rate', 1, count(*) FROM raw_events WHERE event = 'view'
UNION ALL SELECT 'frequent_itemsets', count(*), coalesce(sum(freq), 0) FROM {{itemsets}}
UNION ALL SELECT 'association_rules', count(*), coalesce(sum(confidence), 0) FROM {{rules}}
