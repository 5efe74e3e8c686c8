-- uses: rings
SELECT DISTINCT geom_id,
       CASE WHEN gap IS NULL THEN 'not_line' WHEN gap > 1 THEN 'endpoints_too_far'
            WHEN is_valid THEN 'ok' ELSE 'not_valid' END AS status,
       if(status = 'ok', n_points, NULL) AS n_points, if(status = 'ok', area, NULL) AS area,
       if(status = 'ok', polygon_wkt, NULL) AS polygon_wkt
FROM survey_lines LEFT JOIN rings USING (wkt)
