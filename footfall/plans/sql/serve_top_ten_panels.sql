SELECT rank::INT AS rank,
    max(itemid) FILTER (event = 'view') AS view_itemid,
    max(total_count::INT) FILTER (event = 'view') AS view_count,
    max(itemid) FILTER (event = 'addtocart') AS addtocart_itemid,
    max(total_count::INT) FILTER (event = 'addtocart') AS addtocart_count,
    max(itemid) FILTER (event = 'transaction') AS transaction_itemid,
    max(total_count::INT) FILTER (event = 'transaction') AS transaction_count
FROM {{ranked_items}}
WHERE rank <= 10 AND event IN ('view', 'addtocart', 'transaction')
GROUP BY rank
