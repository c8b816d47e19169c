-- The funnel totals and rates of the table `counted`.
SELECT
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    round(coalesce(addtocart / nullif(n_view, 0) * 100, 0), 2) AS view_to_cart_rate,
    round(coalesce("transaction" / nullif(addtocart, 0) * 100, 0), 2) AS cart_to_transaction_rate,
    round(coalesce("transaction" / nullif(n_view, 0) * 100, 0), 2) AS view_to_transaction_rate
FROM counted
