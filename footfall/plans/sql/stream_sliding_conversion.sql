SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    coalesce(addtocart / nullif(n_view, 0) * 100, 0) AS view_to_cart_rate,
    coalesce("transaction" / nullif(addtocart, 0) * 100, 0) AS cart_to_transaction_rate
FROM (SELECT event, event_ts, unnest(range(5)) AS back FROM {{kept_messages}} WHERE event_ts IS NOT NULL)
GROUP BY window_start
