-- uses: shapes
-- Every line as given and as a closed ring, with all pairs of its segments compared.
WITH forms AS (
    SELECT wkt, shape_id, gap, as_ring,
           CASE WHEN as_ring AND v[1] != v[-1] THEN list_append(v, v[1]) ELSE v END AS path
    FROM (SELECT *, unnest([false, true]) AS as_ring FROM shapes WHERE kind = 'LINESTRING')
), pieces AS (
    SELECT shape_id, as_ring, closed, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
           x2 - x1 AS dx, y2 - y1 AS dy,
           (x1 - origin[1]) * (y2 - origin[2]) - (x2 - origin[1]) * (y1 - origin[2]) AS swept,
           row_number() OVER (PARTITION BY shape_id, as_ring ORDER BY place) AS i,
           count(*) OVER (PARTITION BY shape_id, as_ring) AS n
    FROM (SELECT shape_id, as_ring, path[1] AS origin, path[1][:2] = path[-1][:2] AS closed,
                 unnest(path[:-2]) AS a, unnest(path[2:]) AS b, unnest(range(1, len(path))) AS place
          FROM forms)
    WHERE a[:2] != b[:2]
), meetings AS (
    SELECT shape_id, as_ring, count(*) AS n_contacts
    FROM pieces p JOIN pieces q USING (shape_id, as_ring)
    WHERE p.i < q.i AND CASE
        WHEN q.i = p.i + 1 OR (p.closed AND p.i = 1 AND q.i = q.n)
        THEN p.dx * q.dy = p.dy * q.dx AND p.dx * q.dx + p.dy * q.dy < 0
        ELSE least(p.x1, p.x2) <= greatest(q.x1, q.x2) AND least(q.x1, q.x2) <= greatest(p.x1, p.x2)
         AND least(p.y1, p.y2) <= greatest(q.y1, q.y2) AND least(q.y1, q.y2) <= greatest(p.y1, p.y2)
         AND sign(p.dx * (q.y1 - p.y1) - p.dy * (q.x1 - p.x1))
           * sign(p.dx * (q.y2 - p.y1) - p.dy * (q.x2 - p.x1)) <= 0
         AND sign(q.dx * (p.y1 - q.y1) - q.dy * (p.x1 - q.x1))
           * sign(q.dx * (p.y2 - q.y1) - q.dy * (p.x2 - q.x1)) <= 0 END
    GROUP BY ALL
), sizes AS (
    SELECT shape_id, as_ring, count(*) AS n, abs(sum(swept)) / 2 AS area FROM pieces GROUP BY ALL
)
SELECT forms.*, area, path[1][:2] = path[-1][:2] AS is_closed, coalesce(n, 0)::INT AS n_segments,
       coalesce(meetings.n_contacts, 0) AS n_contacts,
       n IS NOT NULL AND meetings.n_contacts IS NULL AS is_simple
FROM forms LEFT JOIN sizes USING (shape_id, as_ring) LEFT JOIN meetings USING (shape_id, as_ring)
