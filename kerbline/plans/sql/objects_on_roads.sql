-- uses: current_rows
SELECT * FROM (
    SELECT unnest(['EV6', 'RV3,FV65', 'E,R,F']) AS request, object_id, type_id, unnest([
        [r.kortform FOR r IN roads IF r.vegsystem = {vegkategori: 'E', fase: 'V', nummer: 6}],
        [r.kortform FOR r IN roads IF r.vegsystem = {vegkategori: 'R', fase: 'V', nummer: 3}
                                   OR r.vegsystem = {vegkategori: 'F', fase: 'V', nummer: 65}],
        [r.kortform FOR r IN roads IF r.vegsystem.vegkategori IN ('E', 'R', 'F')]
    ]) AS matched
    FROM (SELECT *, lokasjon.vegsystemreferanser AS roads FROM current_rows)
) WHERE len(matched) > 0
