-- uses: drivable
SELECT segment_id, veglenkesekvensid, kommune, vegkategori, nummer, startdato, sluttdato, lengde,
       geometri.wkt
FROM drivable
WHERE fylke = 50 AND start_day <= '2000-01-01' AND (end_day IS NULL OR end_day > '2000-01-01')
