-- uses: sent, last_answers, verdicts
WITH registrations AS (
    SELECT request_id,
           [link ->> 'src' FOR link IN json_extract(doc, '$[*]') IF (link ->> 'rel') = 'start'][1]
               AS start_url
    FROM last_answers WHERE stage = 'register' AND status = 201
)
SELECT s.request_id, environment, if(dryrun, 'JA', 'NEI') AS dryrun,
       v.request_id IS NOT NULL AND reason IS NULL AS validated, reason,
       r.request_id IS NOT NULL AS registered, start_url,
       coalesce(start_url, '') != '' AND s.request_id IN (
           SELECT request_id FROM last_answers WHERE stage = 'start' AND status = 202) AS started
FROM sent s
LEFT JOIN verdicts v ON v.request_id = s.request_id
LEFT JOIN registrations r ON r.request_id = s.request_id
