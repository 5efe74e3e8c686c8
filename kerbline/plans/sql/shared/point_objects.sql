-- uses: current_rows, shapes
SELECT object_id, type_id, end_day, v[1][1] AS x, v[1][2] AS y
FROM current_rows JOIN shapes ON shapes.wkt = geometri.wkt WHERE kind = 'POINT'
