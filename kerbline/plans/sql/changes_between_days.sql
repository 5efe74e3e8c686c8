-- uses: standing
SELECT object_id,
       first(row_id ORDER BY versjon DESC NULLS LAST) FILTER (
           start_day <= '2015-01-01' AND (end_day IS NULL OR end_day > '2015-01-01')) AS old_row_id,
       first(row_id ORDER BY versjon DESC NULLS LAST) FILTER (
           start_day <= '2025-01-01' AND (end_day IS NULL OR end_day > '2025-01-01')) AS new_row_id,
       CASE WHEN old_row_id IS NULL THEN 'appeared' WHEN new_row_id IS NULL THEN 'vanished'
            ELSE 'revised' END AS change
FROM standing GROUP BY object_id HAVING old_row_id IS DISTINCT FROM new_row_id
