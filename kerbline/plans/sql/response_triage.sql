-- uses: responses, landed_pages
SELECT r.source, r.page_id, r.download_id,
       CASE WHEN r.status != 200 THEN 'http_error'
            WHEN NOT r.readable THEN 'malformed'
            WHEN p.page_id IS NULL THEN 'refetch'
            WHEN r.returnert <= 0 THEN 'empty'
            WHEN r.returnert != len(r.elements) THEN 'miscount'
            WHEN r.terminal THEN 'terminal'
            ELSE 'ok' END AS verdict,
       len(r.elements)::INT AS n_elements
FROM responses r LEFT JOIN landed_pages p ON (p.source, p.page_id) = (r.source, r.page_id)
