SELECT event, count, time_stamp
FROM count_snapshots
WHERE event IN ('view', 'addtocart', 'transaction') AND count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event ORDER BY time_stamp DESC, count DESC) = 1
