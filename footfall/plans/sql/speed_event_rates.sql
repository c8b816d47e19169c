SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
    (count(*) FILTER (event = 'view'))::INT AS n_view,
    (count(*) FILTER (event = 'addtocart'))::INT AS addtocart,
    (count(*) FILTER (event = 'transaction'))::INT AS "transaction"
FROM {{kept_messages}}
WHERE event_ts IS NOT NULL
GROUP BY window_start
