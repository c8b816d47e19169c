-- The export files that are arrays of objects, with their elements.
SELECT file_name, json_extract(body, '$[*]') AS elements
FROM (
    SELECT file_name, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\[') THEN content END AS body
    FROM event_files
)
WHERE list_has_all(['OBJECT'], json_type(body, '$[*]'))
