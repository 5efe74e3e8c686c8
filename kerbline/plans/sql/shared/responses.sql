-- The distinct responses of both logs, with the envelope of those that are readable.
WITH logged AS (
    SELECT 'objects' AS source, * FROM object_pages
    UNION BY NAME SELECT 'segments' AS source, * FROM segment_pages
), checked AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                   THEN body END AS doc
    FROM logged
)
SELECT * EXCLUDE (body, doc), doc IS NOT NULL AS readable,
       coalesce((doc ->> '$.metadata.returnert')::BIGINT, 0) AS returnert,
       coalesce(doc ->> '$.metadata.neste.href', '') AS href,
       href = '' OR href = request_url AS terminal,
       json_extract(doc, '$.objekter[*]') AS elements
FROM checked
