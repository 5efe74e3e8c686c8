-- uses: calendar, current_rows
SELECT entry_id, changeset_id, o.versjon AS current_versjon,
       CASE WHEN operation IS NULL THEN 'no_set'
            WHEN o.id IS NULL THEN 'unknown_object'
            WHEN o.type_id != s.type_id THEN 'wrong_type'
            WHEN o.versjon IS DISTINCT FROM e.versjon THEN 'not_current'
            WHEN operation = 'Lukk' AND end_day IS NOT NULL THEN 'already_closed'
            WHEN operation = 'Gjenopprett' AND end_day IS NULL THEN 'not_closed'
            WHEN operation = 'Lukk' AND (day IS NULL OR day < start_day) THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM change_entries e
LEFT JOIN change_sets s USING (changeset_id)
LEFT JOIN current_rows o USING (object_id)
LEFT JOIN calendar ON text = lukkedato
