WITH lists AS (
    SELECT row_id, lokasjon AS l,
           [e FOR e IN lokasjon.vegsystemreferanser IF e IS NOT NULL] AS roads,
           [e FOR e IN lokasjon.stedfestinger IF e IS NOT NULL] AS places
    FROM road_objects
), road_sets AS (
    SELECT row_id, list_sort(list(DISTINCT e.vegsystem.vegkategori)) AS categories,
           list_sort(list(DISTINCT e.vegsystem.fase)) AS phases,
           list_sort(list(DISTINCT e.vegsystem.nummer)) AS numbers,
           list_sort(list(DISTINCT e.metrertLokasjon.retning)) AS directions,
           list_sort(list(DISTINCT e.metrertLokasjon.sideposisjon)) AS sides
    FROM (SELECT row_id, unnest(roads) AS e FROM lists) GROUP BY row_id
), place_sets AS (
    SELECT row_id, list_sort(list(DISTINCT e.type)) AS kinds
    FROM (SELECT row_id, unnest(places) AS e FROM lists) GROUP BY row_id
)
SELECT row_id, l.kommuner, l.fylker,
       [e.vegforvalter FOR e IN l.vegforvaltere IF e IS NOT NULL] AS vegforvaltere,
       [e.navn FOR e IN l."kontraktsområder" IF e IS NOT NULL] AS kontraktsomrader,
       [e.navn FOR e IN l.adresser IF e IS NOT NULL] AS adresser,
       [e.adressekode FOR e IN l.adresser IF e IS NOT NULL] AS adressekoder,
       [e.riksvegrute FOR e IN l.riksvegruter IF e IS NOT NULL] AS riksvegruter,
       if(len(roads) = 0, [], categories) AS vegkategorier,
       if(len(roads) = 0, [], phases) AS vegfaser,
       if(len(roads) = 0, [], numbers) AS vegnumre,
       [e.kortform FOR e IN roads] AS vegsystemreferanser,
       if(len(roads) = 0, [], directions) AS vegsystemreferanseretning,
       if(len(roads) = 0, [], sides) AS sideposisjoner,
       coalesce(list_count([e.strekning FOR e IN roads]) > 0, false) AS strekning,
       coalesce(list_count([e.kryssystem FOR e IN roads]) > 0, false) AS kryssystem,
       coalesce(list_count([e.sideanlegg FOR e IN roads]) > 0, false) AS sideanlegg,
       [e.kortform FOR e IN places] AS stedfestinger,
       if(len(places) = 0, [], kinds) AS stedfestingstyper,
       l.lengde AS stedfestingslengde, l.geometri.wkt AS lokasjonsgeometri
FROM lists LEFT JOIN road_sets USING (row_id) LEFT JOIN place_sets USING (row_id)
