-- uses: kept_entries
SELECT changeset_id, object_id, versjon, entry_id, operation_key, type_id, stedfesting, egenskaper,
       saved, datakatalogversjon
FROM kept_entries WHERE operation IN ('Oppdater', 'DelvisOppdater')
