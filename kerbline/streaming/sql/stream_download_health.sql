-- uses: responses
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (status != 200) AS n_failed,
       count(*) FILTER (status = 200 AND NOT readable) AS n_malformed,
       sum(returnert)::BIGINT AS n_fetched
FROM responses WHERE source = 'objects' GROUP BY ALL
