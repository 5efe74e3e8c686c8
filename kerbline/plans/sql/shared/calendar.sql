-- Every real day beside its exact YYYY-MM-DD text, for the date texts that the tables hold.
SELECT text, TRY_CAST(text AS DATE) AS day
FROM (
    SELECT unnest([metadata.startdato, metadata.sluttdato]) AS text FROM road_objects
    UNION SELECT unnest(egenskaper).datafangstdato FROM road_objects
    UNION SELECT unnest([startdato, sluttdato]) FROM road_segments
    UNION SELECT lukkedato FROM change_entries
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
