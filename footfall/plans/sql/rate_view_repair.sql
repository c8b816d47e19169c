WITH live AS (SELECT DISTINCT ON (window_start) * EXCLUDE (write_id) FROM recent_rate_writes ORDER BY write_id DESC),
recounts AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, "timestamp") AS window_start,
        window_start + INTERVAL 10 SECONDS AS window_end,
        (count(*) FILTER (event = 'view'))::INT AS n_view,
        (count(*) FILTER (event = 'addtocart'))::INT AS addtocart,
        (count(*) FILTER (event = 'transaction'))::INT AS "transaction"
    FROM raw_events
    WHERE "timestamp" IS NOT NULL
    GROUP BY window_start
)
SELECT recounts.*, CASE
    WHEN live.window_start IS NULL THEN 'inserted'
    WHEN live.n_view = recounts.n_view AND live.addtocart = recounts.addtocart
        AND live."transaction" = recounts."transaction" THEN 'confirmed'
    ELSE 'corrected'
END AS status
FROM recounts LEFT JOIN live ON live.window_start = recounts.window_start
UNION ALL
SELECT *, 'untouched' FROM live ANTI JOIN recounts USING (window_start)
