-- uses: drivable, shapes, steps
WITH anchors AS (
    SELECT DISTINCT geom_id, v[1][1] AS x, v[1][2] AS y
    FROM survey_lines JOIN shapes USING (wkt) WHERE kind = 'LINESTRING'
), edges AS (
    SELECT segment_id, a[1] AS x1, a[2] AS y1, b[1] - a[1] AS dx, b[2] - a[2] AS dy,
           least(a[1], b[1]) - 51 AS west, greatest(a[1], b[1]) + 51 AS east
    FROM drivable JOIN shapes ON shapes.wkt = geometri.wkt JOIN steps USING (shape_id)
    WHERE end_day IS NULL
), projected AS (
    SELECT *, greatest(0, least(1, coalesce(
               ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS along
    FROM anchors JOIN edges ON x BETWEEN west AND east
), near AS (
    SELECT geom_id, segment_id,
           sqrt((x - x1 - along * dx) ** 2 + (y - y1 - along * dy) ** 2) AS metres
    FROM projected WHERE metres <= 50
    QUALIFY metres - min(metres) OVER (PARTITION BY geom_id) <= 0.000001
)
SELECT geom_id, min(segment_id) AS segment_id, min(metres) AS distance_m
FROM anchors LEFT JOIN near USING (geom_id) GROUP BY geom_id
