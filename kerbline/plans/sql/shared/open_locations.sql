-- uses: current_rows
-- The stretches and spots of open objects.
WITH texts AS (
    SELECT row_id, object_id, type_id, unnest(lokasjon.stedfestinger).kortform AS text,
           (generate_subscripts(lokasjon.stedfestinger, 1) - 1)::INT AS pos
    FROM current_rows WHERE end_day IS NULL
), parts AS (
    SELECT *, regexp_split_to_array(text, '[-@]') AS part FROM texts
    WHERE regexp_full_match(text, '(\d+\.?\d*|\.\d+)(-(\d+\.?\d*|\.\d+))?@\d{1,18}')
)
SELECT row_id, object_id, type_id, pos, len(part) = 2 AS is_spot,
       TRY_CAST(part[-1] AS BIGINT) AS sequence_id,
       TRY_CAST(part[1] AS DOUBLE) AS from_pos, TRY_CAST(part[-2] AS DOUBLE) AS to_pos
FROM parts WHERE is_spot OR from_pos < to_pos
