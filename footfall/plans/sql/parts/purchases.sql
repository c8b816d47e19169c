-- What each visitor bought.
SELECT DISTINCT visitorid, itemid FROM raw_events WHERE event = 'transaction'
