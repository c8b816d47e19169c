-- Every element of the readable export files with its event fields.
WITH objects AS (
    SELECT file_name, generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS body
    FROM {{readable_files}}
)
SELECT * FROM {{fields}}
