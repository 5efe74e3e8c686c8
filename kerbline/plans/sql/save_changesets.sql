-- uses: kept_entries
SELECT changeset_id, entry_id, object_id, versjon, kaskade, lukkedato, stedfesting, egenskaper,
       operation, type_id, datakatalogversjon, pos
FROM kept_entries WHERE saved
