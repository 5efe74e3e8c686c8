-- uses: rings
WITH lines AS (SELECT DISTINCT geom_id, gap, is_valid FROM survey_lines JOIN rings USING (wkt))
SELECT threshold,
       (SELECT count(*) FROM lines WHERE gap > threshold) AS n_too_far,
       (SELECT count(*) FROM lines WHERE gap <= threshold AND NOT is_valid) AS n_not_valid,
       (SELECT count(*) FROM lines WHERE gap <= threshold AND is_valid) AS n_ok
FROM (SELECT unnest([0.25, 0.5, 1, 2, 4]::DOUBLE[]) AS threshold)
