-- The messages that a stream keeps if it is stopped and resumed once.
WITH runs AS (SELECT *, arrived_at >= TIMESTAMPTZ '2025-04-28 01:00:00+00' AS resumed FROM {{messages}})
SELECT * FROM runs
WHERE NOT coalesce(resumed AND millis <= (SELECT max(millis) FROM runs WHERE NOT resumed) - 20000, false)
QUALIFY row_number() OVER (PARTITION BY visitorid, millis ORDER BY resumed, msg_offset) = 1
