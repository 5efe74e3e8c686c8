-- uses: current_rows, listed_attributes, delivered_attributes
WITH held AS (
    SELECT object_id, attribute_id, value, times
    FROM current_rows JOIN delivered_attributes USING (row_id)
    WHERE type_id IN (SELECT type_id FROM catalogue_types)
), due AS (
    SELECT object_id, listed_attributes.* FROM current_rows JOIN listed_attributes USING (type_id)
), judged AS (
    SELECT object_id, attribute_id, unnest([
        if(navn IS NULL, 'unlisted', NULL),
        if(times > 1, 'repeated', NULL),
        if(obligatorisk AND value IS NULL, 'required', NULL),
        if(len(tillatte_verdier) > 0 AND NOT list_contains(tillatte_verdier, value),
           'not_allowed', NULL),
        if(value IS NOT NULL AND NOT CASE datatype
            WHEN 'Heltall' THEN regexp_full_match(value, '-?\d+')
            WHEN 'Flyttall' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
            WHEN 'Dato' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
                             AND TRY_CAST(value AS DATE) IS NOT NULL
            WHEN 'Boolsk' THEN value IN ('true', 'false') END, 'wrong_type', NULL)
    ]) AS rule, value
    FROM held FULL JOIN due USING (object_id, attribute_id)
)
SELECT * FROM judged WHERE rule IS NOT NULL
