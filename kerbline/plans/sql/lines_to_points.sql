-- uses: steps, measured_lines
WITH halfway AS (
    SELECT shape_id, coalesce((length_m / 2 - walked + metres) / nullif(metres, 0), 0) AS part,
           [a[k] + part * (b[k] - a[k]) FOR k IN [1, 2, 3]] AS middle
    FROM steps JOIN measured_lines USING (shape_id) WHERE walked >= length_m / 2
    QUALIFY i = min(i) OVER (PARTITION BY shape_id)
)
SELECT geom_id, method, place[1] AS x, place[2] AS y, place[3] AS z FROM (
    SELECT geom_id,
           unnest(['geographical_center', 'center_point', 'start_point', 'end_point']) AS method,
           unnest([[x, y], middle, v[1], v[-1]]) AS place
    FROM (SELECT DISTINCT * FROM survey_lines)
    LEFT JOIN measured_lines USING (wkt) LEFT JOIN halfway USING (shape_id)
)
