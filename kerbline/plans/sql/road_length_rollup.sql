-- uses: drivable
SELECT (3 - grouping(vegkategori) - grouping(fylke) - grouping(kommune))::INT AS level,
       vegkategori, fylke, kommune, count(*) AS n_segments,
       count(DISTINCT veglenkesekvensid) AS n_sequences, sum(coalesce(lengde, 0)) AS length_m
FROM drivable WHERE end_day IS NULL
GROUP BY ROLLUP (vegkategori, fylke, kommune) HAVING count(*) > 0
