-- uses: standing
WITH kept AS (
    SELECT type_id, start_day, end_day, lokasjon.kommuner,
           coalesce(array_to_string(list_sort(list_distinct(lokasjon.fylker)), ','), '') AS counties,
           [r.vegsystem.vegkategori || concat('/', r.vegsystem.fase, '/', r.vegsystem.nummer)
            FOR r IN lokasjon.vegsystemreferanser] AS labels,
           row_number() OVER (PARTITION BY id ORDER BY versjon DESC NULLS LAST) = 1 AS is_current
    FROM standing
)
SELECT type_id, counties, count(*) AS n_versions, count(*) FILTER (is_current) AS n_current,
       list_sort(list_distinct(flatten(list(kommuner)))) AS kommuner,
       list_sort(list_distinct(flatten(list(labels)))) AS roads,
       min(start_day)::TEXT AS first_day,
       CASE WHEN count(end_day) = count(*) THEN max(end_day)::TEXT END AS end_day
FROM kept GROUP BY type_id, counties
