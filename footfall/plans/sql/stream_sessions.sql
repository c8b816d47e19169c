WITH paused AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY visitorid ORDER BY millis) AS pause
    FROM {{messages}}
    WHERE visitorid IS NOT NULL AND millis IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY visitorid ORDER BY millis) AS visit FROM paused
)
SELECT visitorid, min(event_ts) AS session_start, max(event_ts) AS session_end,
    CASE WHEN bool_or(event = 'transaction') THEN 'bought' WHEN bool_or(event = 'addtocart') THEN 'carted'
        ELSE 'browsed' END AS outcome
FROM numbered
GROUP BY visitorid, visit
