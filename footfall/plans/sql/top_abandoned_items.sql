SELECT * FROM {{most_abandoned}}
