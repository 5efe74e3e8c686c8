-- uses: responses
-- The first readable response per download and URL.
SELECT * FROM responses WHERE readable
QUALIFY row_number() OVER (PARTITION BY source, download_id, request_url ORDER BY page_id) = 1
