SELECT window_start, n_view, addtocart, "transaction"
FROM {{rate_view}}
WHERE coalesce(n_view, addtocart, "transaction") IS NOT NULL
