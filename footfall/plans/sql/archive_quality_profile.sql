SELECT timezone('UTC', "timestamp")::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (visitorid IS NULL) AS no_visitor,
    count(*) FILTER (itemid IS NULL) AS no_item,
    count(*) FILTER (NOT regexp_full_match(visitorid, '[0-9]+') OR NOT regexp_full_match(itemid, '[0-9]+')) AS odd_id,
    count(*) FILTER (coalesce(event, '') NOT IN ('view', 'addtocart', 'transaction')) AS other_event,
    count(*) FILTER (event = 'transaction' AND coalesce(isnan(transactionid), true)) AS no_order,
    count(*) - count(DISTINCT row(itemid, visitorid, event, transactionid, "timestamp")) AS repeats
FROM raw_events
GROUP BY day
