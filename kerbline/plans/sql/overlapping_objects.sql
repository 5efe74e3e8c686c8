-- uses: open_locations
SELECT a.object_id AS object_a, b.object_id AS object_b, sequence_id, type_id,
       min(greatest(a.from_pos, b.from_pos)) AS from_pos, max(least(a.to_pos, b.to_pos)) AS to_pos
FROM open_locations a JOIN open_locations b USING (sequence_id, type_id)
WHERE a.object_id < b.object_id AND greatest(a.from_pos, b.from_pos) < least(a.to_pos, b.to_pos)
GROUP BY 1, 2, 3, 4
