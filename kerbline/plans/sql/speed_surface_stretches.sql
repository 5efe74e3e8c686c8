-- uses: open_locations, delivered_attributes
WITH claims AS (
    SELECT l.*, value FROM open_locations l
    LEFT JOIN delivered_attributes a ON a.row_id = l.row_id AND attribute_id = type_id * 100 + 1
    WHERE type_id IN (210, 220) AND NOT is_spot
), atoms AS (
    SELECT sequence_id, cut AS low, lead(cut) OVER (PARTITION BY sequence_id ORDER BY cut) AS high
    FROM (SELECT DISTINCT sequence_id, unnest([from_pos, to_pos]) AS cut FROM claims)
), valued AS (
    SELECT sequence_id, low, high, last(value ORDER BY object_id) FILTER (type_id = 210) AS speed,
           last(value ORDER BY object_id) FILTER (type_id = 220) AS surface
    FROM atoms JOIN claims USING (sequence_id) WHERE from_pos <= low AND high <= to_pos
    GROUP BY sequence_id, low, high HAVING coalesce(speed, surface) IS NOT NULL
), marked AS (
    SELECT *, lag((high, speed, surface)) OVER (PARTITION BY sequence_id ORDER BY low)
              IS DISTINCT FROM (low, speed, surface) AS begins
    FROM valued
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY sequence_id ORDER BY low))::INT AS piece_no
    FROM marked
)
SELECT sequence_id, piece_no, min(low) AS from_pos, max(high) AS to_pos, speed, surface
FROM numbered GROUP BY ALL
