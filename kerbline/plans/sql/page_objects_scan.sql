-- uses: delivered_objects
SELECT page_id, pos, download_id, type_id, object_id, versjon, sist_modifisert,
       len(element -> '$.egenskaper[*]')::INT AS n_attributes, terminal
FROM delivered_objects WHERE is_page
