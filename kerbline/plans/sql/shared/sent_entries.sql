-- uses: sent
WITH keyed AS (
    SELECT *, unnest(['registrer', 'oppdater', 'lukk', 'gjenopprett', 'korriger', 'fjern',
                      'delvisOppdater', 'delvisKorriger']) AS operation
    FROM sent
), lists AS (
    SELECT * EXCLUDE (doc, document), doc ->> '$.datakatalogversjon' AS datakatalogversjon,
           (doc -> operation -> 'vegobjekter')::JSON[] AS entries
    FROM keyed
)
SELECT *, (entry ->> 'objektId')::BIGINT AS object_id, (entry ->> 'versjon')::BIGINT AS versjon
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry,
             (generate_subscripts(entries, 1) - 1)::INT AS pos FROM lists)
WHERE json_type(entry) = 'OBJECT'
