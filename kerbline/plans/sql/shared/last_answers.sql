-- The last answer per submission and stage; doc is its body if that is well-formed.
SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM submit_responses
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id, stage ORDER BY received_at DESC, response_id DESC)
