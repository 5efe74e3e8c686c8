-- uses: responses, landed_pages
WITH RECURSIVE walk AS (
    SELECT source, download_id, arg_min(request_url, page_id) AS request_url, []::TEXT[] AS seen,
           0::BIGINT AS kept, 0::BIGINT AS stated
    FROM responses GROUP BY source, download_id
    UNION ALL
    SELECT source, download_id, href, list_append(seen, request_url), kept + len(elements),
           stated + returnert
    FROM walk JOIN landed_pages USING (source, download_id, request_url)
    WHERE returnert > 0 AND NOT terminal AND NOT list_contains(seen, request_url)
), stops AS (
    SELECT *, CASE WHEN list_contains(seen, request_url) THEN 'loop'
                   WHEN page_id IS NULL THEN 'missing'
                   WHEN returnert <= 0 THEN 'empty'
                   ELSE 'terminal' END AS stop_reason
    FROM walk LEFT JOIN landed_pages USING (source, download_id, request_url)
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY source, download_id)
)
SELECT source, download_id, len(seen) AS pages_kept, kept AS elements_kept,
       stated + if(stop_reason = 'terminal', returnert, 0) AS fetched, stop_reason,
       request_url AS stop_url, len(seen) > 0 AS success
FROM stops
