WITH RECURSIVE links AS {{partners}},
reached AS (
    SELECT itemid, itemid AS origin FROM links GROUP BY itemid HAVING itemid < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (itemid) WHERE partner > origin
),
grouped AS (SELECT itemid, min(origin) AS group_id FROM reached GROUP BY itemid)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
