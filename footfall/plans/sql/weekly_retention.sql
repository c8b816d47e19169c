WITH weeks AS (
    SELECT visitorid, event, date_trunc('week', timezone('UTC', "timestamp"))::DATE AS week,
        min(week) OVER (PARTITION BY visitorid) AS cohort_week
    FROM raw_events
    WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT visitorid) AS cohort_size FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, cohort_size,
    count(DISTINCT visitorid) AS active,
    count(DISTINCT visitorid) FILTER (event = 'transaction') AS buyers,
    active / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
