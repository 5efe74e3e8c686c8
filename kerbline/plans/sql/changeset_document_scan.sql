-- uses: sent_entries
SELECT request_id, operation, pos, (entry ->> 'typeId')::BIGINT AS type_id, object_id, versjon,
       CASE (CASE operation WHEN 'lukk' THEN entry ->> 'kaskadelukking'
                            WHEN 'gjenopprett' THEN entry ->> 'kaskadegjenoppretting'
                            WHEN 'fjern' THEN entry ->> 'kaskadefjerning' END)
            WHEN 'JA' THEN true WHEN 'NEI' THEN false END AS kaskade,
       entry ->> 'lukkedato' AS lukkedato, datakatalogversjon
FROM sent_entries
