-- uses: open_locations, drivable
-- A gap begins at a segment's start or a zone's end, wherever no zone goes on from there.
WITH zones AS (
    SELECT * FROM open_locations WHERE type_id = 210 AND NOT is_spot
), roads AS (
    SELECT segment_id, veglenkesekvensid AS sequence_id, startposisjon, sluttposisjon, lengde
    FROM drivable
    WHERE end_day IS NULL AND vegkategori IN ('E', 'R', 'F') AND startposisjon < sluttposisjon
), openings AS (
    SELECT *, startposisjon AS opens FROM roads
    UNION SELECT roads.*, to_pos FROM roads JOIN zones USING (sequence_id)
    WHERE to_pos > startposisjon AND to_pos < sluttposisjon
), gaps AS (
    SELECT o.*, least(min(z.from_pos), any_value(sluttposisjon)) AS closes
    FROM openings o LEFT JOIN zones z ON z.sequence_id = o.sequence_id AND z.to_pos > opens
    GROUP BY ALL
)
SELECT segment_id, (row_number() OVER (PARTITION BY segment_id ORDER BY opens))::INT AS gap_no,
       opens AS from_pos, closes AS to_pos,
       lengde * (closes - opens) / (sluttposisjon - startposisjon) AS length_m
FROM gaps WHERE opens < closes
