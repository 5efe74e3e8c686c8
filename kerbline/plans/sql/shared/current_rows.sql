-- uses: standing
-- The latest delivery of each object's highest version.
SELECT * FROM standing
QUALIFY row_number() OVER (PARTITION BY id ORDER BY versjon DESC NULLS LAST) = 1
