SELECT CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS itemid,
    user_id::VARCHAR AS visitorid,
    CASE event_type WHEN 'view' THEN 'view' WHEN 'click' THEN 'addtocart' ELSE 'transaction' END AS event,
    CASE WHEN event_type = 'purchase' THEN event_id::DOUBLE END AS transactionid,
    make_timestamptz(epoch_us(date_trunc('millisecond', ts))) AS "timestamp"
FROM events
WHERE event_type IN ('view', 'click', 'purchase')
