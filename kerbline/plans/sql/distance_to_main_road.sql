-- uses: drivable
WITH RECURSIVE arcs AS (
    SELECT unnest([startnode, sluttnode]) AS src, unnest([sluttnode, startnode]) AS dst, lengde,
           vegkategori
    FROM drivable
    WHERE end_day IS NULL AND startnode NOT NULL AND sluttnode NOT NULL AND lengde >= 0
), routes (node_id, metres) USING KEY (node_id) AS (
    SELECT src, min(if(vegkategori IN ('E', 'R'), 0, 'inf'::DOUBLE)) FROM arcs GROUP BY src
    UNION ALL
    SELECT dst, min(offered.metres + lengde)
    FROM routes offered
    JOIN arcs ON src = offered.node_id
    JOIN recurring.routes known ON known.node_id = dst
    WHERE offered.metres + lengde < known.metres GROUP BY dst
)
SELECT node_id, nullif(metres, 'inf'::DOUBLE) AS distance_m FROM routes
