-- uses: standing, delivered_objects
WITH stored AS (
    SELECT object_id, versjon, {type_id: type_id, startdato: metadata.startdato,
           sluttdato: metadata.sluttdato, sist_modifisert: metadata.sist_modifisert} AS was
    FROM standing WHERE versjon IS NOT NULL
), incoming AS (
    SELECT object_id, versjon, struct_pack(type_id, startdato, sluttdato, sist_modifisert) AS came
    FROM delivered_objects WHERE is_page AND object_id IS NOT NULL AND versjon IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_id, versjon ORDER BY fetched_at DESC, page_id DESC, pos DESC)
), decided AS (
    SELECT *, CASE WHEN was IS NULL THEN 'inserted'
                   WHEN came.sist_modifisert > was.sist_modifisert THEN 'updated'
                   WHEN came.sist_modifisert NOT NULL AND was.sist_modifisert IS NULL THEN 'updated'
                   ELSE 'kept' END AS action
    FROM stored FULL JOIN incoming USING (object_id, versjon)
)
SELECT object_id, versjon, action, unnest(if(action = 'kept', was, came)) FROM decided
