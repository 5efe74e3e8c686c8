-- uses: point_objects
SELECT a.object_id AS object_a, b.object_id AS object_b, type_id,
       sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m
FROM point_objects a JOIN point_objects b USING (type_id)
WHERE a.object_id < b.object_id AND a.end_day IS NULL AND b.end_day IS NULL AND distance_m <= 1
