WITH repeats AS (
    SELECT * FROM change_entries JOIN change_sets USING (changeset_id)
    WHERE operation IN ('Lukk', 'Gjenopprett')
    QUALIFY row_number() OVER (PARTITION BY changeset_id, object_id ORDER BY entry_id) > 1
)
SELECT changeset_id, operation, count(*) AS n_duplicates, min(entry_id) AS entry_id,
       arg_min(format('Found a duplicate of {}-{} in the changeset.', object_id, versjon), entry_id)
           AS message
FROM repeats GROUP BY changeset_id, operation
