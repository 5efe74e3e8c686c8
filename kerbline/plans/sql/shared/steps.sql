-- uses: shapes
-- The steps from vertex a to vertex b of every line, with the length walked at their end.
SELECT *, sum(metres) OVER (PARTITION BY shape_id ORDER BY i) AS walked
FROM (
    SELECT *, sqrt((b[1] - a[1]) ** 2 + (b[2] - a[2]) ** 2) AS metres
    FROM (SELECT shape_id, unnest(v[:-2]) AS a, unnest(v[2:]) AS b, unnest(range(1, len(v))) AS i
          FROM shapes WHERE kind = 'LINESTRING')
)
