-- uses: current_rows, rings
SELECT object_id, type_id, versjon,
       list_min([a.id FOR a IN egenskapstyper IF a.navn = 'Geometri, flate']) AS attribute_id,
       area, polygon_wkt
FROM current_rows JOIN catalogue_types USING (type_id) JOIN rings ON rings.wkt = geometri.wkt
WHERE end_day IS NULL AND attribute_id IS NOT NULL AND gap <= 1 AND is_valid
