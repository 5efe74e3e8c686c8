-- uses: delivered_attributes
SELECT attribute_id, value, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY attribute_id))::BIGINT AS n_values
FROM delivered_attributes WHERE value IS NOT NULL
GROUP BY attribute_id, value QUALIFY 20 * approx_count >= n_values
