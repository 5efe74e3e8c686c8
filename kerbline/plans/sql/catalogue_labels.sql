-- uses: column_labels
SELECT * FROM column_labels
