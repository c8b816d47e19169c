WITH baskets AS {{purchases}}
SELECT antecedent, consequent, confidence, lift FROM {{rules}}
