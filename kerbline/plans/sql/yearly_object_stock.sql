-- uses: standing
WITH counted AS (
    SELECT * FROM (SELECT *, unnest(range(2000, 2026))::INT AS year FROM standing)
    WHERE start_day <= make_date(year, 1, 1)
      AND (end_day IS NULL OR end_day > make_date(year, 1, 1))
    QUALIFY row_number() OVER (PARTITION BY year, id ORDER BY versjon DESC NULLS LAST) = 1
)
SELECT year, type_id, count(*) AS n_objects, sum(coalesce(lokasjon.lengde, 0)) AS length_m
FROM counted GROUP BY ALL
