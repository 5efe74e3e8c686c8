-- uses: standing
WITH pairs AS (
    SELECT extract_id, pair, split_part(pair, '=', 1) AS key, split_part(pair, '=', 2) AS value
    FROM (SELECT *, unnest(string_split(nullif(query_string, ''), '&')) AS pair
          FROM extract_requests)
), requests AS (
    SELECT extract_id, type_id,
           count(DISTINCT key) = count(key) AND count(key) = count(*) FILTER (
               regexp_full_match(pair, '(fylke|kommune)=\d+(,\d+)*|alle_versjoner=(true|false)')
               OR regexp_full_match(pair, 'vegsystemreferanse=[A-Z]{1,2}\d*(,[A-Z]{1,2}\d*)*')
               OR (regexp_full_match(pair, 'tidspunkt=\d{4}-\d\d-\d\d')
                   AND TRY_CAST(value AS DATE) >= '0001-01-01')
               OR pair LIKE 'inkluder=%') AS valid,
           TRY_CAST(string_split(max(value) FILTER (key = 'fylke'), ',') AS BIGINT[]) AS counties,
           TRY_CAST(string_split(max(value) FILTER (key = 'kommune'), ',') AS BIGINT[]) AS towns,
           [regexp_extract(token, '(.)([A-Z]?)(.*)', ['category', 'phase', 'digits'])
            FOR token IN string_split(max(value) FILTER (key = 'vegsystemreferanse'), ',')]
               AS roads,
           TRY_CAST(max(value) FILTER (key = 'tidspunkt') AS DATE) AS day,
           bool_or(pair = 'alle_versjoner=true' OR key = 'tidspunkt') AS history
    FROM extract_requests LEFT JOIN pairs USING (extract_id) GROUP BY extract_id, type_id
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY id, type_id ORDER BY versjon DESC NULLS LAST) AS age
    FROM standing
), answers AS (
    SELECT extract_id, id FROM requests JOIN versions USING (type_id)
    WHERE (history OR age = 1)
      AND (day IS NULL OR (start_day <= day AND (end_day IS NULL OR end_day > day)))
      AND (counties IS NULL OR list_has_any(lokasjon.fylker, counties))
      AND (towns IS NULL OR list_has_any(lokasjon.kommuner, towns))
      AND (roads IS NULL OR list_bool_or(flatten([[
              r.vegsystem.vegkategori = t.category AND t.phase IN ('', r.vegsystem.fase)
              AND (t.digits = '' OR r.vegsystem.nummer = TRY_CAST(t.digits AS BIGINT))
              FOR t IN roads] FOR r IN lokasjon.vegsystemreferanser])))
)
SELECT extract_id, valid, if(valid, count(id), NULL) AS n_rows,
       if(valid, count(DISTINCT id), NULL) AS n_objects
FROM requests LEFT JOIN answers USING (extract_id) GROUP BY extract_id, valid
