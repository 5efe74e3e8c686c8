-- uses: current_rows
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT id AS child, unnest(flatten([r.vegobjekter FOR r IN relasjoner.foreldre])) AS parent
        FROM current_rows
    ) WHERE parent != child AND parent IN (SELECT id FROM road_objects)
), rooted (object_id, root_id, depth) USING KEY (object_id) AS (
    SELECT id, id, 0 FROM current_rows WHERE id NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT child, min(root_id), min(depth) + 1 FROM rooted JOIN links ON parent = object_id
    WHERE child NOT IN (SELECT object_id FROM recurring.rooted) GROUP BY child
)
SELECT o.object_id, root_id, root.type_id AS root_type_id, depth
FROM current_rows o
LEFT JOIN rooted ON rooted.object_id = o.id
LEFT JOIN current_rows root ON root.id = root_id
