-- The first message of each visitor and event time.
SELECT * FROM {{messages}}
QUALIFY row_number() OVER (PARTITION BY visitorid, millis ORDER BY msg_offset) = 1
