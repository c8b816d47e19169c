WITH days AS (
    SELECT timezone('UTC', "timestamp")::DATE AS day,
        count(*) FILTER (event = 'view') AS n_view,
        count(*) FILTER (event = 'addtocart') AS addtocart,
        count(*) FILTER (event = 'transaction') AS "transaction"
    FROM raw_events
    WHERE "timestamp" IS NOT NULL
    GROUP BY day
)
SELECT *,
    coalesce(addtocart / nullif(n_view, 0) * 100, 0) AS view_to_cart_rate,
    coalesce("transaction" / nullif(addtocart, 0) * 100, 0) AS cart_to_transaction_rate,
    coalesce("transaction" / nullif(n_view, 0) * 100, 0) AS view_to_transaction_rate,
    coalesce(sum("transaction") OVER last_week / nullif(sum(n_view) OVER last_week, 0) * 100, 0) AS week_rate
FROM days
WINDOW last_week AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
