-- uses: standing
WITH versions AS (
    SELECT *, lag(versjon) OVER history AS previous_versjon, lag(end_day) OVER history AS ended
    FROM standing WHERE versjon IS NOT NULL WINDOW history AS (PARTITION BY id ORDER BY versjon)
)
SELECT * FROM (
    SELECT object_id, versjon, unnest([
        if(start_day IS NULL, 'no_start', NULL),
        if(end_day < start_day, 'ends_before_start', NULL),
        if(versjon - previous_versjon > 1, 'skipped_number', NULL),
        if(start_day > ended, 'gap', NULL),
        if(previous_versjon NOT NULL AND start_day < coalesce(ended, 'infinity'), 'overlap', NULL)
    ]) AS fault, previous_versjon
    FROM versions
) WHERE fault IS NOT NULL
