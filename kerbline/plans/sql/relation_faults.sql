-- uses: current_rows
WITH claims AS (
    SELECT id AS parent_id, unnest(flatten([r.vegobjekter FOR r IN relasjoner.barn])) AS child_id,
           'parent' AS side
    FROM current_rows
    UNION SELECT unnest(flatten([r.vegobjekter FOR r IN relasjoner.foreldre])), id, 'child'
    FROM current_rows
), links AS (
    SELECT parent_id, child_id, list(side) AS sides FROM claims
    WHERE parent_id IS NOT NULL AND child_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT parent_id, child_id,
           CASE WHEN parent_id = child_id THEN 'self'
                WHEN parent_id NOT IN (SELECT id FROM road_objects) THEN 'missing_parent'
                WHEN child_id NOT IN (SELECT id FROM road_objects) THEN 'missing_child'
                WHEN len(sides) = 1 THEN sides[1] || '_only' END AS fault
    FROM links
) WHERE fault IS NOT NULL
