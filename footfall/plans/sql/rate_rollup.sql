SELECT grain, timezone('UTC', date_trunc(grain, timezone('UTC', window_start))) AS period_start,
    count(*) AS n_windows,
    sum(coalesce(n_view, 0))::BIGINT AS n_view,
    sum(coalesce(addtocart, 0))::BIGINT AS addtocart,
    sum(coalesce("transaction", 0))::BIGINT AS "transaction",
    max(coalesce(n_view, 0)) AS peak_views
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {{rate_view}})
GROUP BY grain, period_start
