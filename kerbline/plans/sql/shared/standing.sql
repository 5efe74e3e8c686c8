-- uses: calendar
-- The latest delivery of each version.
SELECT o.*, o.id AS object_id, o.metadata.versjon, s.day AS start_day, e.day AS end_day
FROM road_objects o
LEFT JOIN calendar s ON s.text = o.metadata.startdato
LEFT JOIN calendar e ON e.text = o.metadata.sluttdato
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.id, o.metadata.versjon ORDER BY fetched_at DESC, row_id DESC)
