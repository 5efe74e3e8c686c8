-- uses: standing, delivered_attributes
WITH versions AS (
    SELECT object_id, versjon, row_id, lag(versjon) OVER history AS previous_versjon,
           lag(row_id) OVER history AS previous_row
    FROM standing WHERE versjon IS NOT NULL WINDOW history AS (PARTITION BY id ORDER BY versjon)
    QUALIFY previous_versjon IS NOT NULL
), sides AS (
    SELECT * EXCLUDE (row_id), unnest([previous_row, row_id]) AS row_id, unnest([0, 1]) AS is_new
    FROM versions
)
SELECT object_id, versjon, attribute_id, previous_versjon,
       max(value) FILTER (is_new = 0) AS old_value, max(value) FILTER (is_new = 1) AS new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM sides JOIN delivered_attributes USING (row_id)
GROUP BY object_id, versjon, attribute_id, previous_versjon
HAVING old_value IS DISTINCT FROM new_value
