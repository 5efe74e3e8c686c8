-- uses: delivered
SELECT *, (element ->> '$.id')::BIGINT AS object_id,
       (element ->> '$.metadata.versjon')::BIGINT AS versjon,
       element ->> '$.metadata.startdato' AS startdato,
       element ->> '$.metadata.sluttdato' AS sluttdato,
       element ->> '$.metadata.sist_modifisert' AS sist_modifisert
FROM delivered WHERE source = 'objects'
