-- uses: current_rows, contacts
WITH outlines AS (
    SELECT DISTINCT geom_id, path, [p[1] FOR p IN path] AS xs, [p[2] FOR p IN path] AS ys
    FROM survey_lines JOIN contacts USING (wkt)
    WHERE as_ring AND gap <= 1 AND is_simple AND len(path) >= 4
), drawn AS (
    SELECT object_id, type_id, coalesce(own.v, road.v) AS given, list_append(given, given[-1]) AS v
    FROM current_rows LEFT JOIN shapes own ON own.wkt = geometri.wkt
    LEFT JOIN shapes road ON road.wkt = lokasjon.geometri.wkt
    WHERE end_day IS NULL
), strokes AS (
    SELECT object_id, type_id, place, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT object_id, type_id, unnest(v[:-2]) AS a, unnest(v[2:]) AS b,
                 unnest(range(1, len(v))) AS place FROM drawn)
), sides AS (
    SELECT geom_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT geom_id, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM outlines)
), near AS (
    SELECT geom_id, strokes.* FROM outlines JOIN strokes
      ON list_min(xs) <= greatest(x1, x2) AND least(x1, x2) <= list_max(xs)
     AND list_min(ys) <= greatest(y1, y2) AND least(y1, y2) <= list_max(ys)
), compared AS (
    SELECT geom_id, object_id, type_id,
           sign((p.x2 - p.x1) * (q.y1 - p.y1) - (p.y2 - p.y1) * (q.x1 - p.x1)) AS side,
           least(p.x1, p.x2) <= greatest(q.x1, q.x2) AND least(q.x1, q.x2) <= greatest(p.x1, p.x2)
           AND least(p.y1, p.y2) <= greatest(q.y1, q.y2)
           AND least(q.y1, q.y2) <= greatest(p.y1, p.y2)
           AND side * sign((p.x2 - p.x1) * (q.y2 - p.y1) - (p.y2 - p.y1) * (q.x2 - p.x1)) <= 0
           AND sign((q.x2 - q.x1) * (p.y1 - q.y1) - (q.y2 - q.y1) * (p.x1 - q.x1))
             * sign((q.x2 - q.x1) * (p.y2 - q.y1) - (q.y2 - q.y1) * (p.x2 - q.x1)) <= 0 AS touches,
           place = 1 AND (p.y1 > q.y1) != (p.y2 > q.y1) AND side = sign(p.y2 - p.y1) AS crosses_ray
    FROM sides p JOIN near q USING (geom_id)
)
SELECT geom_id, object_id, type_id, if(bool_or(touches), 'border', 'inside') AS relation
FROM compared GROUP BY geom_id, object_id, type_id
HAVING bool_or(touches) OR count(*) FILTER (crosses_ray) % 2 = 1
