SELECT * FROM {{rate_view}}
