-- uses: point_objects
WITH RECURSIVE links AS (
    SELECT a.object_id AS src, b.object_id AS dst
    FROM point_objects a JOIN point_objects b USING (type_id)
    WHERE type_id = 50 AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 25
), connected AS (
    SELECT * FROM links
    UNION SELECT connected.src, links.dst FROM connected JOIN links ON links.src = connected.dst
)
SELECT src AS object_id, if(count(*) >= 3, min(dst), NULL) AS hotspot_id, count(*) AS group_size
FROM connected GROUP BY src
