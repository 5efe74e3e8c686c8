-- uses: open_locations, drivable
SELECT object_id, pos, segment_id, type_id, greatest(l.from_pos, startposisjon) AS from_pos,
       least(l.to_pos, sluttposisjon) AS to_pos,
       lengde * (least(l.to_pos, sluttposisjon) - greatest(l.from_pos, startposisjon))
       / (sluttposisjon - startposisjon) AS length_m
FROM open_locations l JOIN drivable ON veglenkesekvensid = sequence_id
WHERE end_day IS NULL AND startposisjon < sluttposisjon AND CASE
    WHEN is_spot THEN l.from_pos >= startposisjon AND l.from_pos < sluttposisjon
                      OR l.from_pos = 1 AND sluttposisjon = 1
    ELSE l.from_pos < sluttposisjon AND l.to_pos > startposisjon END
