-- uses: standing, dated_sets
WITH hits AS (
    SELECT object_id, versjon, bool_or(operation = 'Fjern') AS removed,
           last(operation ORDER BY added_at, entry_id) AS decider,
           last(lukkedato ORDER BY added_at, entry_id) AS closing_day
    FROM change_entries JOIN dated_sets USING (changeset_id)
    WHERE operation IN ('Lukk', 'Gjenopprett', 'Fjern') AND NOT refused
    GROUP BY ALL
)
SELECT object_id, versjon,
       CASE WHEN removed THEN 'removed' WHEN decider = 'Lukk' THEN 'closed'
            WHEN decider = 'Gjenopprett' THEN 'restored' ELSE 'kept' END AS action,
       CASE action WHEN 'closed' THEN closing_day WHEN 'kept' THEN metadata.sluttdato END
           AS sluttdato
FROM standing LEFT JOIN hits USING (object_id, versjon) WHERE versjon IS NOT NULL
