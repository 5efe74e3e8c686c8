-- uses: calendar, current_rows, listed_attributes, delivered_attributes
WITH measurements AS (
    SELECT type_id, element.kvalitet.datafangstmetode AS method, day,
           TRY_CAST(regexp_extract(element.kvalitet."nøyaktighet", '^\d{1,9}$') AS BIGINT) AS cm
    FROM current_rows
    JOIN listed_attributes USING (type_id)
    JOIN delivered_attributes USING (row_id, attribute_id)
    LEFT JOIN calendar ON text = element.datafangstdato
    WHERE end_day IS NULL AND contains(navn, 'Geometri')
)
SELECT type_id, method, count(*) AS n_measured, count(cm) AS n_rated, median(cm) AS median_cm,
       max(cm) AS worst_cm, min(day) AS oldest_capture
FROM measurements GROUP BY ALL
