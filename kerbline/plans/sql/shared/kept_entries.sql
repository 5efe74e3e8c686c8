-- uses: dated_sets
-- The first entry per object version in the sets that take entries and aren't refused.
WITH firsts AS (
    SELECT * FROM change_entries JOIN dated_sets USING (changeset_id)
    WHERE NOT refused
      AND operation IN ('Lukk', 'Gjenopprett', 'Fjern', 'Oppdater', 'DelvisOppdater')
    QUALIFY row_number() OVER (PARTITION BY changeset_id, object_id, versjon ORDER BY entry_id) = 1
), checked AS (
    SELECT *, operation NOT LIKE '%Oppdater' OR list_bool_and([
               part IS NULL OR (json_valid(part) AND regexp_matches(part, '^\s*[\[{]'))
               FOR part IN [stedfesting, egenskaper]]) AS saved
    FROM firsts
)
SELECT *, CASE WHEN kaskade THEN 'JA' ELSE 'NEI' END AS flag,
       row_number() OVER (PARTITION BY changeset_id, saved ORDER BY entry_id) - 1 AS pos
FROM checked
