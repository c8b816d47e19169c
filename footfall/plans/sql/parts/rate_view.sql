-- The last write of each window.
SELECT window_start, window_end, n_view, addtocart, "transaction", write_id
FROM rate_writes
QUALIFY write_id = max(write_id) OVER (PARTITION BY window_start)
