SELECT itemid, count(*) AS transaction_count
FROM raw_events
WHERE event = 'view'
GROUP BY itemid
ORDER BY transaction_count DESC, itemid NULLS LAST
LIMIT 10
