-- Per delivery and attribute id, the first element and the number of elements.
SELECT row_id, element.id AS attribute_id, element, element.verdi AS value,
       count(*) OVER (PARTITION BY row_id, element.id) AS times
FROM (SELECT row_id, unnest(egenskaper) AS element, generate_subscripts(egenskaper, 1) AS place
      FROM road_objects)
WHERE element.id < 100000
QUALIFY row_number() OVER (PARTITION BY row_id, element.id ORDER BY place) = 1
