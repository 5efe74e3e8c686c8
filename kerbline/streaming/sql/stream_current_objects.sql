-- uses: current_rows
SELECT object_id, row_id, type_id, versjon, fetched_at, metadata.sluttdato, geometri.wkt AS geometri
FROM current_rows
