-- uses: sent_entries, last_answers, verdicts
WITH last_edits AS (
    SELECT * FROM sent_entries
    WHERE NOT dryrun AND object_id IS NOT NULL AND versjon IS NOT NULL
      AND operation IN ('lukk', 'gjenopprett', 'fjern', 'oppdater', 'delvisOppdater')
    QUALIFY 1 = rank() OVER (
        PARTITION BY environment, object_id ORDER BY submitted_at DESC, request_id DESC)
), started AS (
    SELECT request_id FROM last_answers WHERE stage = 'register' AND status = 201
    INTERSECT SELECT request_id FROM last_answers WHERE stage = 'start' AND status = 202
)
SELECT environment, object_id, operation, versjon, request_id, pos,
       (entry ->> 'typeId')::BIGINT AS type_id, if(reason IS NULL, 'resend', 'review') AS action
FROM last_edits ANTI JOIN started USING (request_id) LEFT JOIN verdicts USING (request_id)
QUALIFY row_number() OVER (PARTITION BY environment, object_id, operation, versjon ORDER BY pos) = 1
