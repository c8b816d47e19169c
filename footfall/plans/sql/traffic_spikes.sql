WITH minutes AS (
    SELECT event, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute_start, count(*) AS count
    FROM raw_events
    WHERE event IN ('view', 'addtocart', 'transaction') AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(count) OVER (
        PARTITION BY event ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0) AS hour_before
    FROM minutes
)
SELECT event, minute_start, count, hour_before / 60 AS baseline
FROM compared
WHERE count >= 10 AND count * 12 > hour_before
