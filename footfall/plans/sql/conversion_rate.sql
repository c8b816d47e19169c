-- Without batch_timestamp, the time of the run.
WITH counted AS (SELECT * FROM raw_events)
SELECT * FROM {{funnel}}
