WITH later AS (WITH counted AS (SELECT * FROM raw_events) SELECT COLUMNS(*)::DOUBLE FROM {{funnel}}),
earlier AS (
    WITH counted AS (SELECT * FROM raw_events WHERE "timestamp" < TIMESTAMPTZ '2025-04-14 00:00:00+00')
    SELECT COLUMNS(*)::DOUBLE FROM {{funnel}}
)
SELECT metric, value, previous
FROM (UNPIVOT later ON COLUMNS(*) INTO NAME metric VALUE value)
JOIN (UNPIVOT earlier ON COLUMNS(*) INTO NAME metric VALUE previous) USING (metric)
