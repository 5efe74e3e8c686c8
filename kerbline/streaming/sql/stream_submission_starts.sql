SELECT r.response_id, r.request_id, r.received_at AS registered_at,
       min(s.received_at) AS started_at, min(s.received_at) IS NULL AS stalled
FROM submit_responses r
LEFT JOIN submit_responses s
       ON s.request_id = r.request_id AND s.stage = 'start' AND s.status = 202
      AND epoch_us(s.received_at) - epoch_us(r.received_at) BETWEEN 0 AND 3600000000
WHERE r.stage = 'register' AND r.status = 201
GROUP BY ALL
