-- The association rules of the table `baskets`.
WITH itemsets AS {{itemsets}},
splits AS (SELECT *, unnest(items) AS consequent FROM itemsets)
SELECT head.items AS antecedent_items, array_to_string(head.items, ',') AS antecedent, consequent, splits.support,
    splits.freq / head.freq AS confidence, splits.freq / head.freq / tail.support AS lift
FROM splits
JOIN itemsets AS head ON head.items = list_filter(splits.items, lambda item: item <> consequent)
JOIN itemsets AS tail ON tail.items = [consequent]
WHERE splits.freq * 5 >= head.freq
