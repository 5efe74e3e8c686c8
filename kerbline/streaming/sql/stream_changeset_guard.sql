SELECT changeset_id, operation, count(*) AS n_added,
       CASE WHEN operation IN ('Lukk', 'Gjenopprett') THEN count(DISTINCT object_id)
            ELSE count(DISTINCT (object_id, versjon)) END AS n_unique,
       CASE WHEN n_added = n_unique THEN 'clean'
            WHEN operation IN ('Lukk', 'Gjenopprett') THEN 'refused'
            ELSE 'deduplicated' END AS state
FROM change_entries JOIN change_sets USING (changeset_id)
WHERE operation IN ('Lukk', 'Gjenopprett', 'Fjern', 'Oppdater', 'DelvisOppdater')
GROUP BY changeset_id, operation
