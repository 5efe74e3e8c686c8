-- uses: drivable, delivered_segments
WITH incoming AS (
    SELECT * FROM delivered_segments WHERE is_page AND segment_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY segment_id ORDER BY fetched_at DESC, page_id DESC, pos DESC)
), sides AS (
    SELECT *, vegsystemreferanse.vegsystem.fase,
           (veglenkesekvensid, startposisjon, sluttposisjon, startnode, sluttnode, type, detaljniva,
            fylke, kommune, startdato, sluttdato, lengde, geometri.wkt, geometri.srid,
            vegsystemreferanse.vegsystem.vegkategori, vegsystemreferanse.vegsystem.nummer,
            vegsystemreferanse.kortform) AS fields
    FROM (SELECT *, false AS came, true AS is_drivable FROM drivable
          UNION ALL BY NAME SELECT *, true AS came FROM incoming)
)
SELECT segment_id,
       CASE WHEN bool_and(came) THEN 'inserted' WHEN NOT bool_and(is_drivable) THEN 'deleted'
            WHEN count(DISTINCT fields) > 1 THEN 'updated' ELSE 'kept' END AS action,
       last(fase ORDER BY came) AS fase, last(sluttdato ORDER BY came) AS sluttdato,
       last(lengde ORDER BY came) AS lengde
FROM sides GROUP BY segment_id HAVING bool_or(is_drivable)
