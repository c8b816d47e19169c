WITH changes AS (
    SELECT *, coalesce(count::BIGINT - lag(count) OVER (PARTITION BY event ORDER BY time_stamp, count), 0) AS change
    FROM count_snapshots
    WHERE count IS NOT NULL
)
SELECT event, timezone('UTC', time_stamp)::DATE AS day,
    sum(CASE WHEN change < 0 THEN count ELSE change END)::BIGINT AS increase,
    count(*) FILTER (change < 0) AS restarts
FROM changes
GROUP BY ALL
