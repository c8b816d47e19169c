WITH judged AS (
    SELECT event,
        msg_offset = min(msg_offset) OVER (PARTITION BY visitorid, millis) AS is_kept,
        msg_offset > min(msg_offset) OVER (PARTITION BY visitorid, millis, itemid, event) AS is_repeat
    FROM {{messages}}
)
SELECT event, count(*) AS n_messages, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (is_repeat) AS n_repeats,
    count(*) FILTER (NOT is_kept AND NOT is_repeat) AS n_lost
FROM judged
GROUP BY event
