-- uses: drivable
WITH RECURSIVE ends AS (
    SELECT segment_id, coalesce(lengde, 0) AS metres, unnest([startnode, sluttnode]) AS node,
           unnest([sluttnode, startnode]) AS far, unnest([false, startnode != sluttnode]) AS reversed
    FROM drivable WHERE end_day IS NULL AND startnode IS NOT NULL AND sluttnode IS NOT NULL
), forks AS (
    SELECT node FROM ends GROUP BY node HAVING count(*) != 2
), walks AS (
    -- From every segment end, until a fork or the way's own beginning.
    SELECT node AS from_node, segment_id AS opening, 1 AS step_no, * FROM ends
    UNION
    SELECT from_node, opening, step_no + 1, e.*
    FROM walks w JOIN ends e ON e.node = w.far AND e.segment_id != w.segment_id
    WHERE w.far != from_node AND w.far NOT IN (FROM forks)
), links AS (
    SELECT from_node, opening, min(segment_id) AS link_id, arg_max(far, step_no) AS to_node,
           sum(metres) AS link_length_m
    FROM walks GROUP BY ALL
    HAVING from_node = to_node OR from_node IN (FROM forks)
), chosen AS (
    SELECT * FROM links
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY from_node, opening) = 1
)
SELECT segment_id, link_id, step_no, reversed, from_node, to_node, link_length_m
FROM walks JOIN chosen USING (from_node, opening)
