-- uses: landed_pages
SELECT source, page_id, download_id, (row_number() OVER so_far)::INT AS page_no, returnert,
       (sum(returnert) OVER so_far)::BIGINT AS total_fetched
FROM landed_pages WHERE returnert > 0
WINDOW so_far AS (PARTITION BY source, download_id ORDER BY page_id)
