-- uses: current_rows
WITH edges AS (
    SELECT object_id, [e.verdi FOR e IN egenskaper IF e.id = 48701][1] AS material,
           list_distinct([r.vegobjekter FOR r IN relasjoner.foreldre IF r.type.id = 601][1]) AS ids
    FROM current_rows WHERE type_id = 487
)
SELECT c.object_id, parent_id, material, p.id IS NOT NULL AS parent_found,
       [e.verdi FOR e IN p.egenskaper IF e.id = 60101][1] AS parent_condition,
       p.metadata.sluttdato AS parent_sluttdato
FROM (SELECT *, unnest(if(len(ids) > 0, ids, [NULL])) AS parent_id FROM edges) c
LEFT JOIN current_rows p ON p.id = parent_id AND p.type_id = 601
