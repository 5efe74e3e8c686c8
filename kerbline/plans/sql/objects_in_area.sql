-- uses: current_rows
SELECT request, object_id, type_id, versjon, lokasjon.fylker, lokasjon.kommuner
FROM (
    SELECT 'fylke=50,34' AS request, * FROM current_rows
    WHERE list_has_any(lokasjon.fylker, [50, 34])
    UNION ALL SELECT 'kommune=5071,3471', * FROM current_rows
    WHERE list_has_any(lokasjon.kommuner, [5071, 3471])
    UNION ALL SELECT 'fylke=50&kommune=5072,3471', * FROM current_rows
    WHERE list_contains(lokasjon.fylker, 50) AND list_has_any(lokasjon.kommuner, [5072, 3471])
)
