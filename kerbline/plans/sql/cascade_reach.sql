-- uses: current_rows
WITH RECURSIVE links AS (
    SELECT id AS parent, unnest(flatten([r.vegobjekter FOR r IN relasjoner.barn])) AS child
    FROM current_rows
), reached (changeset_id, object_id, depth) USING KEY (changeset_id, object_id) AS (
    SELECT DISTINCT changeset_id, object_id, 0
    FROM change_entries JOIN change_sets USING (changeset_id)
    WHERE kaskade AND operation IN ('Lukk', 'Gjenopprett', 'Fjern')
    UNION ALL
    SELECT DISTINCT r.changeset_id, child, r.depth + 1
    FROM reached r
    JOIN links ON parent = r.object_id AND child IS NOT NULL
    ANTI JOIN recurring.reached seen
           ON seen.changeset_id = r.changeset_id AND seen.object_id = child
)
SELECT changeset_id, object_id, type_id, depth FROM reached JOIN current_rows USING (object_id)
