-- uses: listed_attributes, delivered_attributes
SELECT row_id, attribute_id, element.kvalitet."målemetode" AS malemetode,
       element.kvalitet.datafangstmetode, element.kvalitet."nøyaktighet" AS noyaktighet,
       element.kvalitet.synbarhet, element.kvalitet."målemetodeHøyde" AS malemetode_hoyde,
       element.kvalitet."datafangstmetodeHøyde" AS datafangstmetode_hoyde,
       element.kvalitet."nøyaktighetHøyde" AS noyaktighet_hoyde, element.datafangstdato,
       element."høydereferanse" AS hoydereferanse
FROM road_objects
JOIN listed_attributes USING (type_id)
LEFT JOIN delivered_attributes USING (row_id, attribute_id)
WHERE contains(navn, 'Geometri')
