-- uses: current_rows
SELECT object_id, row_id, type_id, versjon, metadata.startdato, metadata.sluttdato, n_deliveries,
       n_versions
FROM current_rows JOIN (
    SELECT id, count(*) AS n_deliveries, count(DISTINCT metadata.versjon) AS n_versions
    FROM road_objects GROUP BY id
) USING (id)
