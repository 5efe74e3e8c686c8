-- uses: sent_entries, last_answers
SELECT object_id, count(DISTINCT request_id) OVER (PARTITION BY object_id) AS n_submissions,
       request_id, client, operation, versjon
FROM sent_entries
WHERE NOT dryrun AND environment = 'prod' AND object_id IS NOT NULL
  AND operation IN ('lukk', 'gjenopprett', 'fjern', 'oppdater', 'delvisOppdater')
  AND request_id IN (SELECT request_id FROM last_answers WHERE stage = 'register' AND status = 201)
  AND request_id IN (SELECT request_id FROM last_answers WHERE stage = 'start' AND status = 202)
QUALIFY 1 = row_number() OVER (
    PARTITION BY object_id ORDER BY submitted_at DESC, request_id DESC, operation DESC, pos DESC)
