WITH days AS (SELECT DISTINCT visitorid, itemid, ts::DATE AS day FROM {{actions}} WHERE event = 'transaction'),
waits AS (SELECT *, day - lag(day) OVER (PARTITION BY visitorid, itemid ORDER BY day) AS wait FROM days)
SELECT itemid, count(DISTINCT visitorid) AS buyers,
    count(DISTINCT visitorid) FILTER (wait IS NOT NULL) AS repeat_buyers, avg(wait) AS days_between
FROM waits
GROUP BY itemid
