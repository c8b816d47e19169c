WITH marked AS (
    SELECT make_timestamptz(epoch_us(arrived_at) // 3600000000 * 3600000000) AS arrival_hour, millis,
        max(millis) OVER earlier AS mark
    FROM {{messages}}
    WHERE millis IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(arrived_at) // 30000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT arrival_hour, limit_seconds, count(*) AS n_messages,
    count(*) FILTER (millis <= mark - limit_seconds * 1000) AS n_late
FROM (SELECT *, unnest([10, 20, 60, 600]) AS limit_seconds FROM marked)
GROUP BY arrival_hour, limit_seconds
