-- uses: delivered_segments
WITH latest AS (
    SELECT * FROM delivered_segments WHERE segment_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY segment_id ORDER BY fetched_at DESC, page_id DESC, pos DESC)
)
SELECT fylke, vegsystemreferanse.vegsystem.vegkategori, count(*) AS n_segments,
       sum(coalesce(lengde, 0)) AS length_m
FROM latest
WHERE is_drivable AND (regexp_full_match(sluttdato, '\d{4}-\d\d-\d\d')
                       AND TRY_CAST(sluttdato AS DATE) >= '0001-01-01') IS NOT TRUE
GROUP BY ALL
