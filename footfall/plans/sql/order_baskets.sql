SELECT TRY_CAST(transactionid AS BIGINT) AS order_id,
    CASE WHEN count(DISTINCT visitorid) = 1 THEN min(visitorid) END AS visitorid,
    count(DISTINCT visitorid) AS n_visitors,
    min("timestamp") AS ordered_at,
    list_sort(list_distinct(list(itemid))) AS items
FROM raw_events
WHERE event = 'transaction' AND order_id = transactionid AND abs(transactionid) < pow(2, 53)
GROUP BY order_id
