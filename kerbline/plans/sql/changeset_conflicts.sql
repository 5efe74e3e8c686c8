SELECT object_id, versjon, count(DISTINCT changeset_id) AS n_sets,
       list_sort(list(DISTINCT operation)) AS operations,
       first(changeset_id ORDER BY created_at, changeset_id) AS first_changeset_id,
       last(changeset_id ORDER BY created_at, changeset_id) AS last_changeset_id
FROM change_entries JOIN change_sets USING (changeset_id)
GROUP BY object_id, versjon HAVING n_sets > 1
