-- uses: measured_lines
SELECT DISTINCT geom_id, v IS NOT NULL AS is_line, len(v[1]) = 3 AS has_z, len(v)::INT AS n_points,
       length_m, gap AS end_gap_m,
       list_min([p[1] FOR p IN v]) AS min_x, list_min([p[2] FOR p IN v]) AS min_y,
       list_max([p[1] FOR p IN v]) AS max_x, list_max([p[2] FOR p IN v]) AS max_y
FROM survey_lines LEFT JOIN measured_lines USING (wkt)
