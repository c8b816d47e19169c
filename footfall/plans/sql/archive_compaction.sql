SELECT DISTINCT *, timezone('UTC', "timestamp")::DATE AS event_date FROM raw_events
