SELECT unnest(['CSV', 'Txt', 'dbf']) AS requested, unnest(['csv', 'txt', 'csv']) AS extension,
       row_id, nullif([e.verdi FOR e IN egenskaper IF e.navn = 'Merknad'][1], '') AS note,
       lokasjon.kommuner, geometri.lengde AS geometrilengde,
       geometri.egengeometri AS har_egengeometri
FROM road_objects
