-- uses: current_rows, measured_lines
SELECT object_id, type_id, if(geometri.lengde IS NULL, 'missing', 'wrong') AS fault,
       geometri.lengde AS stated_m, length_m AS measured_m
FROM current_rows JOIN measured_lines l ON l.wkt = geometri.wkt
WHERE stated_m IS NULL
   OR (abs(stated_m - length_m) > 0.05 AND abs(stated_m - length_m) > 0.01 * length_m)
