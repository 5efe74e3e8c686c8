-- uses: responses, landed_pages
WITH lacking AS (
    SELECT source, download_id, arg_min(request_url, page_id) AS request_url
    FROM responses GROUP BY ALL
    UNION SELECT source, download_id, href FROM landed_pages WHERE returnert > 0 AND href != ''
    EXCEPT SELECT source, download_id, request_url FROM landed_pages
)
SELECT source, download_id, request_url AS url, count(page_id)::INT AS attempts,
       arg_max(status, page_id) AS last_status, count(page_id) >= 3 AS gave_up
FROM lacking LEFT JOIN responses USING (source, download_id, request_url)
GROUP BY ALL
