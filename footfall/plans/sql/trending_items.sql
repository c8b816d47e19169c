WITH days AS (
    SELECT ts::DATE AS day, itemid, count(DISTINCT visitorid) AS visitors
    FROM {{actions}}
    WHERE event = 'view'
    GROUP BY ALL
),
calendar AS (
    SELECT today.day, count(*) AS covered
    FROM (SELECT DISTINCT day FROM days) AS today
    JOIN (SELECT DISTINCT day FROM days) AS earlier ON today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(sum(earlier.visitors), 0) / any_value(covered) AS baseline
    FROM days AS today
    JOIN calendar USING (day)
    LEFT JOIN days AS earlier ON earlier.itemid = today.itemid AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY ALL
),
rising AS (
    SELECT *, (visitors - baseline) / sqrt(baseline + 1) AS surprise
    FROM compared
    WHERE visitors >= 3 AND visitors > baseline
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY surprise DESC, itemid))::INT AS rank,
    itemid, visitors, baseline, surprise
FROM rising
QUALIFY rank <= 10
