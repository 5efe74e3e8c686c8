-- The catalogue's attributes, parent types and child types in order.
WITH lists AS (
    SELECT type_id, 'attribute' AS kind, 'ET_' AS prefix,
           [{id: a.id, navn: a.navn} FOR a IN egenskapstyper IF a.id < 100000] AS items
    FROM catalogue_types
    UNION ALL
    SELECT type_id, 'parent', 'Forelder_', [r.innhold.type FOR r IN relasjonstyper.foreldre]
    FROM catalogue_types
    UNION ALL
    SELECT type_id, 'child', 'Barn_', [r.innhold.type FOR r IN relasjonstyper.barn]
    FROM catalogue_types
)
SELECT type_id, kind, (place - 1)::INT AS pos, item.id AS ref_id,
       item.id || '.' || item.navn AS label, prefix || label AS column_name
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
