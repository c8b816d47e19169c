SELECT itemid, visitorid, event, transactionid, event_ts AS "timestamp" FROM {{kept_messages}}
