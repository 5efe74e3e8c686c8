-- uses: dated_sets, kept_entries
WITH written AS (
    SELECT changeset_id, pos, type_id, object_id, versjon,
           if(operation LIKE '%Oppdater', NULL, flag) AS kaskade,
           CASE operation
               WHEN 'Lukk' THEN ['lukkedato', 'kaskadelukking']
               WHEN 'Gjenopprett' THEN ['kaskadegjenoppretting']
               WHEN 'Fjern' THEN ['kaskadefjerning']
               ELSE if(stedfesting IS NULL, [], ['stedfesting'])
                    || if(egenskaper IS NULL, [], ['egenskaper'])
           END || ['typeId', 'vegobjektId', 'versjon'] AS entry_keys
    FROM kept_entries WHERE saved
)
SELECT changeset_id || '.json' AS file_name, operation_key, pos, entry_keys, kaskade,
       written.type_id, object_id, versjon
FROM dated_sets LEFT JOIN written USING (changeset_id)
WHERE NOT refused AND operation IN ('Lukk', 'Gjenopprett', 'Fjern', 'Oppdater', 'DelvisOppdater',
                                    'Registrer', 'Korriger', 'DelvisKorriger')
