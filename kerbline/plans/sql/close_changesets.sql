-- uses: kept_entries
SELECT changeset_id, pos, lukkedato, flag AS kaskadelukking, type_id, object_id, versjon,
       datakatalogversjon
FROM kept_entries WHERE operation = 'Lukk'
