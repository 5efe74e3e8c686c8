-- uses: calendar
-- The drivable stored segments, each once.
SELECT DISTINCT r.*, vegsystemreferanse.vegsystem.vegkategori, vegsystemreferanse.vegsystem.nummer,
       s.day AS start_day, e.day AS end_day
FROM road_segments r
LEFT JOIN calendar s ON s.text = r.startdato
LEFT JOIN calendar e ON e.text = r.sluttdato
WHERE vegsystemreferanse.vegsystem.fase = 'V'
  AND vegsystemreferanse.vegsystem.nummer IS DISTINCT FROM 99999
