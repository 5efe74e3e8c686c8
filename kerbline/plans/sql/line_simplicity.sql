-- uses: contacts
SELECT DISTINCT geom_id, is_closed, n_segments, n_contacts, is_simple
FROM survey_lines JOIN contacts USING (wkt) WHERE NOT as_ring
