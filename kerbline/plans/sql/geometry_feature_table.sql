-- uses: current_rows
SELECT object_id, metadata.type.id AS vt_id, metadata.type.navn AS vt_navn, versjon,
       metadata.startdato, metadata.sluttdato, metadata.sist_modifisert,
       c.geometri.wkt AS geometri, c.geometri.lengde AS geometrilengde,
       c.geometri.areal AS geometriareal, c.geometri.srid AS geometri_srid,
       c.geometri.egengeometri AS har_egengeometri
FROM current_rows c
