-- The change sets with the catalogue version that held when they were created.
WITH answers AS (
    SELECT *, (CASE WHEN status = 200 AND json_valid(body) THEN body END) ->> '$.versjon' AS stated
    FROM catalogue_versions
)
SELECT s.*, lower(operation[1]) || operation[2:] AS operation_key,
       coalesce((SELECT stated FROM answers WHERE fetched_at <= s.created_at
                 ORDER BY fetched_at DESC, lookup_id DESC LIMIT 1), '2.41') AS datakatalogversjon,
       operation IN ('Lukk', 'Gjenopprett') AND changeset_id IN (
           SELECT changeset_id FROM change_entries
           GROUP BY changeset_id, object_id HAVING count(*) > 1) AS refused
FROM change_sets s
