-- uses: current_rows, point_objects, open_locations, drivable, shapes, steps
WITH roads AS (
    SELECT * FROM drivable WHERE end_day IS NULL AND startposisjon < sluttposisjon
), stranded AS (
    SELECT p.*, versjon FROM point_objects p JOIN current_rows USING (object_id)
    WHERE p.end_day IS NULL AND versjon IS NOT NULL AND object_id NOT IN (
        SELECT object_id FROM open_locations JOIN roads ON sequence_id = veglenkesekvensid
        WHERE from_pos <= sluttposisjon AND startposisjon <= to_pos)
), edges AS (
    SELECT segment_id, veglenkesekvensid AS sequence_id, startposisjon, sluttposisjon, i, metres,
           walked, max(walked) OVER (PARTITION BY segment_id) AS length_m,
           a[1] AS x1, a[2] AS y1, b[1] - a[1] AS dx, b[2] - a[2] AS dy,
           least(a[1], b[1]) - 51 AS west, greatest(a[1], b[1]) + 51 AS east
    FROM roads JOIN shapes ON shapes.wkt = geometri.wkt JOIN steps USING (shape_id)
), projected AS (
    SELECT *, greatest(0, least(1, coalesce(
               ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS along,
           sqrt((x - x1 - along * dx) ** 2 + (y - y1 - along * dy) ** 2) AS to_edge
    FROM stranded JOIN edges ON x BETWEEN west AND east
), near AS (
    SELECT *, min(to_edge) OVER (PARTITION BY object_id, segment_id) AS to_line,
           min(to_edge) OVER (PARTITION BY object_id) AS to_any
    FROM projected
), feet AS (
    SELECT object_id, segment_id, sequence_id, startposisjon + (sluttposisjon - startposisjon)
               * coalesce((walked - (1 - along) * metres) / nullif(length_m, 0), 0) AS position
    FROM near
    WHERE to_line <= 50 AND to_line - to_any <= 0.000001 AND to_edge - to_line <= 0.000001
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY segment_id, i) = 1
)
SELECT object_id, type_id, versjon, segment_id, sequence_id, position
FROM stranded LEFT JOIN feet USING (object_id)
