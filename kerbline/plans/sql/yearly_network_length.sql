-- uses: drivable
WITH years AS (
    SELECT *, coalesce(start_day <= make_date(year, 1, 1)
                       AND (end_day IS NULL OR end_day > make_date(year, 1, 1)), false) AS stands,
           lag(stands) OVER (PARTITION BY segment_id ORDER BY year) AS stood
    FROM (SELECT *, unnest(range(1999, 2026))::INT AS year FROM drivable)
)
SELECT year, vegkategori, count(*) FILTER (stands) AS n_segments,
       coalesce(sum(lengde) FILTER (stands), 0) AS length_m,
       count(*) FILTER (stands AND NOT stood) AS n_new
FROM years WHERE year >= 2000 GROUP BY ALL
