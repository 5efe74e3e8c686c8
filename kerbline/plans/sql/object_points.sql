-- uses: current_rows, shapes, measured_lines
WITH usable AS (
    SELECT wkt, x, y FROM measured_lines
    UNION ALL SELECT wkt, v[1][1], v[1][2] FROM shapes WHERE kind = 'POINT'
)
SELECT object_id, type_id,
       CASE WHEN own.wkt NOT NULL THEN 'geometri' WHEN road.wkt NOT NULL THEN 'lokasjon'
            ELSE 'none' END AS source,
       coalesce(own.x, road.x) AS x, coalesce(own.y, road.y) AS y
FROM current_rows
LEFT JOIN usable own ON own.wkt = geometri.wkt
LEFT JOIN usable road ON road.wkt = lokasjon.geometri.wkt
