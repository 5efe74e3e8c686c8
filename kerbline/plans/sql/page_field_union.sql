-- uses: delivered_objects
WITH RECURSIVE fields AS (
    SELECT type_id, page_id, pos, NULL::TEXT AS path, element AS content
    FROM delivered_objects WHERE is_page
    UNION ALL
    SELECT type_id, page_id, pos, concat_ws('.', path, member.key), coalesce(member.value, 'null')
    FROM (SELECT *, unnest(map_entries(TRY_CAST(content AS MAP(TEXT, JSON)))) AS member
          FROM fields WHERE json_type(content) = 'OBJECT')
)
SELECT type_id, path, count(DISTINCT (page_id, pos)) AS n_present,
       count(DISTINCT (page_id, pos)) FILTER (json_type(content) != 'NULL') AS n_filled, n_objects
FROM fields
JOIN (SELECT type_id, count(*) AS n_objects FROM fields WHERE path IS NULL GROUP BY ALL)
    USING (type_id)
WHERE json_type(content) != 'OBJECT'
GROUP BY ALL
