-- uses: current_rows
WITH named AS (
    SELECT *, list_distinct([a.navn FOR a IN lokasjon."kontraktsområder"]) AS names
    FROM current_rows WHERE end_day IS NULL
)
SELECT contract_area, type_id, count(*) AS n_objects, count(*) FILTER (len(names) > 1) AS n_shared,
       sum(coalesce(geometri.lengde, lokasjon.lengde, 0)) AS length_m,
       sum(coalesce(geometri.areal, 0)) AS area_m2
FROM (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS contract_area FROM named)
GROUP BY ALL
