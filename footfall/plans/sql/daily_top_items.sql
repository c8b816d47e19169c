WITH counts AS (
    SELECT timezone('UTC', "timestamp")::DATE AS day, event, itemid, count(*) AS total_count
    FROM raw_events
    WHERE event IN ('view', 'addtocart', 'transaction') AND itemid IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, event ORDER BY total_count DESC, itemid) AS rank FROM counts)
SELECT today.day, today.event, today.rank::INT AS rank, today.itemid, today.total_count,
    yesterday.rank AS previous_rank, coalesce(yesterday.total_count, 0) AS previous_count
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.day = today.day - 1 AND yesterday.event = today.event AND yesterday.itemid = today.itemid
WHERE today.rank <= 10
