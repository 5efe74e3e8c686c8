-- uses: drivable
SELECT segment_id, vegkategori, nummer, vegsystemreferanse.kortform, type, detaljniva, kommune,
       sluttdato, lengde
FROM drivable
WHERE vegkategori IN ('K', 'P', 'S') AND lower(type) IN ('hoved', 'detaljert')
  AND detaljniva IN ('VT', 'VTKB')
