-- uses: current_rows, listed_attributes, delivered_attributes
SELECT object_id, attribute_id, type_id, attribute_id || '.' || navn AS label, value,
       times IS NOT NULL AS present
FROM current_rows
JOIN listed_attributes USING (type_id)
LEFT JOIN delivered_attributes USING (row_id, attribute_id)
