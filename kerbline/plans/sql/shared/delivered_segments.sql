-- uses: delivered
SELECT *, coalesce(vegsystemreferanse.vegsystem.fase = 'V', false)
          AND vegsystemreferanse.vegsystem.nummer IS DISTINCT FROM 99999 AS is_drivable
FROM (
    SELECT page_id, pos, fetched_at, terminal, is_page, unnest(from_json(element, '{
        "segment_id": "BIGINT", "veglenkesekvensid": "BIGINT",
        "startposisjon": "DOUBLE", "sluttposisjon": "DOUBLE",
        "startnode": "BIGINT", "sluttnode": "BIGINT", "type": "TEXT", "detaljniva": "TEXT",
        "fylke": "BIGINT", "kommune": "BIGINT", "startdato": "TEXT", "sluttdato": "TEXT",
        "lengde": "DOUBLE", "geometri": {"wkt": "TEXT", "srid": "BIGINT"},
        "vegsystemreferanse": {
            "vegsystem": {"vegkategori": "TEXT", "fase": "TEXT", "nummer": "BIGINT"},
            "kortform": "TEXT"}}'))
    FROM delivered WHERE source = 'segments'
)
