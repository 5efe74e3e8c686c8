-- uses: column_labels
SELECT row_id, kind AS direction, ref_id AS related_type_id, id AS object_id, column_name,
       [r.vegobjekter FOR r IN if(kind = 'parent', relasjoner.foreldre, relasjoner.barn)
        IF r.type.id = ref_id][1] AS related_ids
FROM road_objects JOIN column_labels USING (type_id) WHERE kind != 'attribute'
