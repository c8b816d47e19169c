SELECT * EXCLUDE (write_id)
FROM {{rate_view}}
WHERE window_start >= (SELECT max(window_start) FROM rate_writes) - INTERVAL 5 MINUTE
