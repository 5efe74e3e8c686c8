-- uses: responses, delivered_objects, column_labels
WITH listed AS (
    SELECT list(kind || ref_id) AS names FROM column_labels WHERE type_id = 487
), objects AS (
    SELECT *,
           [e FOR e IN json_extract(element, '$.egenskaper[*]')
            IF list_contains(names, 'attribute' || (e ->> 'id'))] AS attributes,
           [r FOR r IN json_extract(element, '$.relasjoner.foreldre[*]')
            IF list_contains(names, 'parent' || (r ->> '$.type.id'))] AS parents,
           [r FOR r IN json_extract(element, '$.relasjoner.barn[*]')
            IF list_contains(names, 'child' || (r ->> '$.type.id'))] AS children
    FROM (SELECT *, (SELECT names FROM listed) AS names FROM delivered_objects)
    WHERE NOT terminal AND page_id IN (
        SELECT min(page_id) FROM responses WHERE type_id = 487 AND readable
        GROUP BY download_id, request_url)
)
SELECT page_id, pos, object_id, (element ->> '$.metadata.type.id')::BIGINT AS vt_id,
       element ->> '$.metadata.type.navn' AS vt_navn,
       versjon, startdato, sluttdato, sist_modifisert,
       [e ->> 'verdi' FOR e IN attributes IF (e ->> 'id') = '48701'][1] AS et_48701,
       [e ->> 'verdi' FOR e IN attributes IF (e ->> 'id') = '48702'][1] AS et_48702,
       [e ->> 'verdi' FOR e IN attributes IF (e ->> 'id') = '48705'][1] AS et_48705,
       [e ->> '$.kvalitet."nøyaktighet"' FOR e IN attributes IF (e ->> 'id') = '48705'][1]
           AS et_48705_noyaktighet,
       [e ->> 'verdi' FOR e IN attributes IF (e ->> 'id') = '48703'][1] AS et_48703,
       [e ->> 'verdi' FOR e IN attributes IF (e ->> 'id') = '48704'][1] AS et_48704,
       [(r -> 'vegobjekter') FOR r IN parents IF (r ->> '$.type.id') = '601'][1]::BIGINT[]
           AS forelder_601,
       [(r -> 'vegobjekter') FOR r IN parents IF (r ->> '$.type.id') = '300'][1]::BIGINT[]
           AS forelder_300,
       [(r -> 'vegobjekter') FOR r IN children IF (r ->> '$.type.id') = '603'][1]::BIGINT[]
           AS barn_603,
       [(r -> 'vegobjekter') FOR r IN children IF (r ->> '$.type.id') = '613'][1]::BIGINT[]
           AS barn_613,
       (element -> '$.lokasjon.kommuner')::BIGINT[] AS kommuner,
       (element -> '$.lokasjon.fylker')::BIGINT[] AS fylker,
       [r ->> 'kortform' FOR r IN (element -> '$.lokasjon.vegsystemreferanser')::JSON[]
        IF json_type(r) = 'OBJECT'] AS vegsystemreferanser,
       element ->> '$.geometri.wkt' AS geometri
FROM objects
