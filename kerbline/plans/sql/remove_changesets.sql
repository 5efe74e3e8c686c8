-- uses: kept_entries
SELECT changeset_id, pos, flag AS kaskadefjerning, type_id, object_id, versjon, datakatalogversjon
FROM kept_entries WHERE operation = 'Fjern'
