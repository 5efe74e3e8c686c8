-- uses: standing
SELECT row_id, fetched_at, type_id, id, metadata.type.id AS metadata_type_id,
       metadata.type.navn AS metadata_type_navn, versjon AS metadata_versjon,
       metadata.startdato AS metadata_startdato, metadata.sluttdato AS metadata_sluttdato,
       metadata.sist_modifisert AS metadata_sist_modifisert, geometri.wkt AS geometri_wkt,
       geometri.lengde AS geometri_lengde, geometri.areal AS geometri_areal,
       geometri.srid AS geometri_srid, geometri.egengeometri AS geometri_egengeometri
FROM standing
WHERE start_day <= '2015-01-01' AND (end_day IS NULL OR end_day > '2015-01-01')
  AND list_has_any([r.vegsystem.vegkategori FOR r IN lokasjon.vegsystemreferanser], ['E', 'R', 'F'])
