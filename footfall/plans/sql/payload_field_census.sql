SELECT field,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS kind,
    count(*) AS n_messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT arrived_at, unnest(json_keys(body)) AS field, unnest(json_type(body, '$.*')) AS type FROM {{messages}})
GROUP BY ALL
