-- Without payload and timestamp, which hold the time of sending.
SELECT file_name, position::INT AS position, itemid, visitorid, event, transactionid FROM {{exported_events}}
