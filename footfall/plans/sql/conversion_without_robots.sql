WITH robots AS (
    SELECT visitorid FROM raw_events
    GROUP BY visitorid, time_bucket(INTERVAL 1 MINUTE, "timestamp")
    HAVING count(DISTINCT "timestamp") > 30
),
labelled AS (
    SELECT *,
        CASE WHEN visitorid IS NULL THEN 'unknown' WHEN visitorid IN (FROM robots) THEN 'robot'
            ELSE 'human' END AS kind
    FROM raw_events
)
SELECT kind, count(DISTINCT visitorid) AS n_visitors,
    count(*) FILTER (event = 'view') AS n_view,
    count(*) FILTER (event = 'addtocart') AS addtocart,
    count(*) FILTER (event = 'transaction') AS "transaction",
    coalesce("transaction" / nullif(n_view, 0) * 100, 0) AS view_to_transaction_rate
FROM labelled
GROUP BY kind
