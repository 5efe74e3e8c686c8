-- uses: shapes, steps
-- Every line with its length and centroid.
SELECT shapes.*, length_m, coalesce(x, v[1][1]) AS x, coalesce(y, v[1][2]) AS y
FROM shapes JOIN (
    SELECT shape_id, sum(metres ORDER BY i) AS length_m,
           sum(metres * (a[1] + b[1]) / 2) / nullif(sum(metres), 0) AS x,
           sum(metres * (a[2] + b[2]) / 2) / nullif(sum(metres), 0) AS y
    FROM steps GROUP BY shape_id
) USING (shape_id)
