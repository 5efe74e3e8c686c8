-- uses: last_answers
-- The submissions that got a verdict; the reason is null for accepted ones.
SELECT request_id, CASE WHEN (doc ->> '$.fremdrift') IS DISTINCT FROM 'UTFØRT'
                        THEN coalesce(doc ->> '$."avvistårsak"', 'Ingen avvist årsak') END AS reason
FROM last_answers WHERE stage = 'validate' AND status = 200
