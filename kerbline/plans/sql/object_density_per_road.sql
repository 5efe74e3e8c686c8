-- uses: current_rows, drivable
WITH roads AS (
    SELECT vegkategori, nummer, sum(coalesce(lengde, 0)) / 1000 AS road_km
    FROM drivable WHERE end_day IS NULL GROUP BY ALL
), placed AS (
    SELECT object_id, type_id, unnest(r.vegsystem)
    FROM (SELECT *, unnest(lokasjon.vegsystemreferanser) AS r FROM current_rows)
    WHERE end_day IS NULL
)
SELECT vegkategori, nummer, type_id, count(DISTINCT object_id) AS n_objects, road_km,
       n_objects / nullif(road_km, 0) AS per_km
FROM roads JOIN placed USING (vegkategori, nummer) WHERE fase = 'V'
GROUP BY vegkategori, nummer, type_id, road_km
