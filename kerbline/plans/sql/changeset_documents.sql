-- uses: dated_sets, kept_entries
WITH entries AS (
    SELECT changeset_id, pos, format('{{{}"{}":"{}","typeId":{},"objektId":{},"versjon":{}}}',
        if(operation = 'Lukk', '"lukkedato":' || coalesce(to_json(lukkedato), 'null') || ',', ''),
        CASE operation WHEN 'Lukk' THEN 'kaskadelukking' WHEN 'Fjern' THEN 'kaskadefjerning'
                       ELSE 'kaskadegjenoppretting' END,
        flag, type_id, object_id, versjon) AS entry
    FROM kept_entries
)
SELECT changeset_id, coalesce(pos // 100, 0)::INT AS doc_no, count(entry)::INT AS n_entries,
       concat('{"', operation_key, '":{"vegobjekter":[', string_agg(entry, ',' ORDER BY pos),
              ']},"datakatalogversjon":"2.41"}') AS document
FROM dated_sets LEFT JOIN entries USING (changeset_id)
WHERE NOT refused
  AND operation IN ('Lukk', 'Gjenopprett', 'Fjern', 'Registrer', 'Korriger', 'DelvisKorriger')
GROUP BY changeset_id, operation_key, doc_no
