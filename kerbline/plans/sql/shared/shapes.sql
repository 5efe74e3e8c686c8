-- The vertices v, as lists of two or three numbers, of every text that is a point or a line.
WITH texts AS (
    SELECT wkt FROM survey_lines
    UNION SELECT geometri.wkt FROM road_segments
    UNION SELECT unnest([geometri.wkt, lokasjon.geometri.wkt]) FROM road_objects
), parts AS (
    SELECT wkt, regexp_extract(upper(wkt), '^\s*(POINT|LINESTRING)\s*Z?\s*\(([-+.\dE,\s]*)\)\s*$',
                               ['kind', 'body']) AS part
    FROM texts
), parsed AS (
    SELECT wkt, part.kind,
           [TRY_CAST(regexp_extract_all(vertex, '\S+') AS DOUBLE[])
            FOR vertex IN string_split(part.body, ',')] AS v
    FROM parts
)
SELECT *, md5_number(wkt) AS shape_id,
       sqrt((v[1][1] - v[-1][1]) ** 2 + (v[1][2] - v[-1][2]) ** 2) AS gap
FROM parsed
WHERE (kind = 'POINT' AND len(v) = 1 OR kind = 'LINESTRING' AND len(v) > 1)
  AND list_distinct([len(vertex) FOR vertex IN v]) IN ([2], [3])
  AND list_bool_and([coalesce(isfinite(number), false) FOR number IN flatten(v)])
