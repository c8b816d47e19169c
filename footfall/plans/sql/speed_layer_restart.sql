SELECT event, count(*) AS count,
    CASE WHEN event IN ('view', 'addtocart', 'transaction') THEN count(event_ts) END AS windowed
FROM {{resumed_messages}}
GROUP BY event
