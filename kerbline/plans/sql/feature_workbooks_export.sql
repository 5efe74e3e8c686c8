-- uses: delivered_objects, column_labels
WITH layouts AS (
    SELECT type_id, list(column_name ORDER BY pos) AS headers, list(ref_id ORDER BY pos) AS ids
    FROM column_labels WHERE kind = 'attribute' GROUP BY type_id
), objects AS (
    SELECT *, (element -> '$.lokasjon.fylker')::BIGINT[] AS fylker,
           [(e ->> 'id')::BIGINT FOR e IN json_extract(element, '$.egenskaper[*]')] AS own_ids,
           [e ->> 'verdi' FOR e IN json_extract(element, '$.egenskaper[*]')] AS own_values
    FROM delivered_objects
    WHERE is_page AND NOT terminal AND type_id IN (SELECT type_id FROM catalogue_types)
)
SELECT type_id, row_number() OVER (PARTITION BY type_id ORDER BY page_id, pos) AS row_no,
       object_id, versjon, coalesce(headers, []) AS attribute_headers,
       [nullif(own_values[list_position(own_ids, n)], '') FOR n IN coalesce(ids, [])]
           AS attribute_values,
       fylker, nullif(element ->> '$.geometri.wkt', '') AS geometri
FROM objects LEFT JOIN layouts USING (type_id)
WHERE list_has_any(fylker, [50, 34])
