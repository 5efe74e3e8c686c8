-- uses: current_rows
WITH links AS (
    SELECT *,
           unnest(list_distinct(flatten([r.vegobjekter FOR r IN relasjoner.foreldre]))) AS parent,
           list_count(flatten([r.vegobjekter FOR r IN relasjoner.barn])) > 0 AS has_children
    FROM current_rows WHERE versjon IS NOT NULL AND end_day IS NULL
)
SELECT c.object_id, c.type_id, c.versjon, max(greatest(p.end_day, c.start_day))::TEXT AS lukkedato,
       if(has_children, 'JA', 'NEI') AS kaskadelukking
FROM links c LEFT JOIN current_rows p ON p.id = c.parent
GROUP BY ALL HAVING bool_and(p.end_day IS NOT NULL)
