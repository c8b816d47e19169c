SELECT * FROM {{ranked_items}}
