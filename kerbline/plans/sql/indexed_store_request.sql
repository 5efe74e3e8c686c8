-- uses: standing
SELECT object_id, row_id, type_id, versjon, metadata.startdato, metadata.sluttdato, geometri.wkt
FROM standing
WHERE list_contains(lokasjon.fylker, 50)
  AND start_day <= '2015-01-01' AND (end_day IS NULL OR end_day > '2015-01-01')
