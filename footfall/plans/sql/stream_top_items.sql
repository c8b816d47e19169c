WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, event, itemid, count(*) AS total_count
    FROM {{kept_messages}}
    WHERE event IN ('view', 'addtocart', 'transaction') AND itemid IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, event,
    (row_number() OVER (PARTITION BY window_start, event ORDER BY total_count DESC, itemid))::INT AS rank,
    itemid, total_count
FROM counts
QUALIFY rank <= 10
