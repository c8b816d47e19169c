SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds
FROM (SELECT lag(window_end) OVER (ORDER BY window_start) AS gap_start, window_start AS gap_end FROM {{rate_view}})
WHERE seconds > 60
