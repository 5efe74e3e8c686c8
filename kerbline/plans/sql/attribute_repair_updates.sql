-- uses: current_rows, delivered_attributes, listed_attributes
WITH cells AS (
    SELECT object_id, attribute_id, type_id, versjon, value AS old_value, trim(value, ' ') AS bare,
           tillatte_verdier,
           CASE WHEN len(tillatte_verdier) > 0 THEN 'allowed'
                WHEN datatype = 'Flyttall' THEN 'decimal'
                WHEN datatype = 'Dato' THEN 'date' END AS rule
    FROM current_rows JOIN delivered_attributes USING (row_id)
    JOIN listed_attributes USING (type_id, attribute_id)
    WHERE end_day IS NULL AND versjon IS NOT NULL
), candidates AS (
    SELECT *, list_distinct([v FOR v IN tillatte_verdier IF lower(v) = lower(bare)]) AS alike,
           bare[7:10] || '-' || bare[4:5] || '-' || bare[1:2] AS day
    FROM cells
)
SELECT object_id, attribute_id, type_id, versjon, rule, old_value,
       CASE WHEN rule = 'allowed' AND len(alike) = 1 THEN alike[1]
            WHEN rule = 'decimal' AND regexp_full_match(bare, '-?\d+,\d+')
            THEN replace(bare, ',', '.')
            WHEN rule = 'date' AND regexp_full_match(bare, '\d\d\.\d\d\.\d{4}')
                 AND TRY_CAST(day AS DATE) IS NOT NULL AND day >= '0001' THEN day END AS new_value
FROM candidates WHERE new_value != old_value
