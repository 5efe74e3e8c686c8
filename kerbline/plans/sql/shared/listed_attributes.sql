-- The catalogue attributes that become columns.
SELECT type_id, a.id AS attribute_id, a.navn, a.datatype, a.obligatorisk, a.tillatte_verdier
FROM (SELECT type_id, unnest(egenskapstyper) AS a FROM catalogue_types)
WHERE a.id < 100000
