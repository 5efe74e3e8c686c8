-- uses: drivable
WITH RECURSIVE ends AS (
    SELECT segment_id, unnest([startnode, sluttnode]) AS node FROM drivable WHERE end_day IS NULL
), links AS (
    SELECT a.segment_id AS src, b.segment_id AS dst FROM ends a JOIN ends b USING (node)
), lowest (segment_id, component_id) USING KEY (segment_id) AS (
    SELECT DISTINCT segment_id, segment_id FROM ends
    UNION ALL
    SELECT dst, min(offered.component_id)
    FROM lowest offered
    JOIN links ON src = offered.segment_id
    JOIN recurring.lowest known ON known.segment_id = dst
    WHERE offered.component_id < known.component_id GROUP BY dst
)
SELECT segment_id, component_id, count(*) OVER piece AS component_segments,
       sum(coalesce(lengde, 0)) OVER piece AS component_length_m
FROM lowest JOIN drivable USING (segment_id) WINDOW piece AS (PARTITION BY component_id)
