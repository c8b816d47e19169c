SELECT itemid, visitorid, event, transactionid, "timestamp"
FROM raw_events
ANTI JOIN (SELECT visitorid FROM raw_events WHERE event = 'removefromcart') USING (visitorid)
