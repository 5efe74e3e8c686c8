SELECT row_id, id, metadata.type.id AS metadata_type_id, metadata.type.navn AS metadata_type_navn,
       metadata.versjon AS metadata_versjon, metadata.startdato AS metadata_startdato,
       metadata.sluttdato AS metadata_sluttdato,
       metadata.sist_modifisert AS metadata_sist_modifisert,
       json_strip_nulls(to_json(egenskaper))::TEXT AS egenskaper,
       json_strip_nulls(to_json(relasjoner.foreldre))::TEXT AS relasjoner_foreldre,
       json_strip_nulls(to_json(relasjoner.barn))::TEXT AS relasjoner_barn,
       to_json(lokasjon.kommuner)::TEXT AS lokasjon_kommuner,
       to_json(lokasjon.fylker)::TEXT AS lokasjon_fylker,
       lokasjon.lengde AS lokasjon_lengde, lokasjon.geometri.wkt AS lokasjon_geometri_wkt,
       json_strip_nulls(to_json(lokasjon."kontraktsområder"))::TEXT AS lokasjon_kontraktsomrader,
       json_strip_nulls(to_json(lokasjon.vegforvaltere))::TEXT AS lokasjon_vegforvaltere,
       json_strip_nulls(to_json(lokasjon.adresser))::TEXT AS lokasjon_adresser,
       json_strip_nulls(to_json(lokasjon.riksvegruter))::TEXT AS lokasjon_riksvegruter,
       json_strip_nulls(to_json(lokasjon.stedfestinger))::TEXT AS lokasjon_stedfestinger,
       json_strip_nulls(to_json(lokasjon.vegsystemreferanser))::TEXT
           AS lokasjon_vegsystemreferanser,
       geometri.wkt AS geometri_wkt, geometri.lengde AS geometri_lengde,
       geometri.areal AS geometri_areal, geometri.srid AS geometri_srid,
       geometri.egengeometri AS geometri_egengeometri
FROM road_objects
