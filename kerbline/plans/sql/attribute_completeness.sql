-- uses: current_rows, listed_attributes, delivered_attributes
SELECT type_id, attribute_id, count(object_id) AS n_objects,
       count(*) FILTER (value != '') AS n_filled,
       count(DISTINCT value) FILTER (value != '') AS n_distinct,
       n_filled / nullif(n_objects, 0) AS fill_rate
FROM listed_attributes
LEFT JOIN (SELECT * FROM current_rows WHERE end_day IS NULL) USING (type_id)
LEFT JOIN delivered_attributes USING (row_id, attribute_id)
GROUP BY type_id, attribute_id
