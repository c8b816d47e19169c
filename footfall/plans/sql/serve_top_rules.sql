WITH baskets AS {{purchases}},
best AS (
    SELECT antecedent, consequent, confidence, lift FROM {{rules}}
    ORDER BY round(confidence, 6) DESC, antecedent, consequent
    LIMIT 10
)
SELECT (row_number() OVER (ORDER BY round(lift, 6), antecedent, consequent))::INT AS position, * FROM best
