-- uses: standing
SELECT tidspunkt, object_id, row_id, type_id, versjon
FROM (SELECT *, unnest(['2000-01-01', '2015-01-01', '2025-01-01']::DATE[]) AS tidspunkt
      FROM standing)
WHERE start_day <= tidspunkt AND (end_day IS NULL OR end_day > tidspunkt)
QUALIFY row_number() OVER (PARTITION BY tidspunkt, object_id ORDER BY versjon DESC NULLS LAST) = 1
