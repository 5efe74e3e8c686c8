-- uses: responses, landed_pages
-- The elements of all readable, non-empty responses; is_page is false for refetched ones.
SELECT * FROM (
    SELECT * EXCLUDE (elements), (source, page_id) IN (SELECT (source, page_id) FROM landed_pages)
               AS is_page,
           unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos
    FROM responses WHERE returnert > 0
) WHERE json_type(element) = 'OBJECT'
