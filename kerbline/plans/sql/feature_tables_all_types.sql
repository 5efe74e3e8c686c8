-- uses: current_rows, column_labels, listed_attributes, delivered_attributes
WITH pivoted AS (
    SELECT type_id, flatten(list(
               CASE WHEN kind = 'attribute' AND contains(label, 'Geometri')
                    THEN [column_name || suffix FOR suffix IN [
                        '', '.Målemetode', '.Datafangstmetode', '.Nøyaktighet', '.Synbarhet',
                        '.MålemetodeHøyde', '.DatafangstmetodeHøyde', '.NøyaktighetHøyde',
                        '.Datafangstdato', '.Høydereferanse']]
                    ELSE [column_name] END
               ORDER BY list_position(['attribute', 'parent', 'child'], kind), pos)) AS names
    FROM column_labels GROUP BY type_id
), cells AS (
    SELECT type_id, count(value) AS n_values
    FROM current_rows
    JOIN listed_attributes USING (type_id)
    JOIN delivered_attributes USING (row_id, attribute_id)
    GROUP BY type_id
)
SELECT type_id, n_rows, coalesce(n_values, 0) AS n_values, list_concat(
    ['objektId', 'VT_ID', 'VT_Navn', 'Versjon', 'Startdato', 'Sluttdato', 'Sist_modifisert'],
    names,
    ['Kommuner', 'Fylker', 'Vegforvaltere', 'Kontraktsområder', 'Adresser', 'Adressekoder',
     'Riksvegruter', 'Vegkategorier', 'Vegfaser', 'Vegnumre', 'Vegsystemreferanser',
     'Vegsystemreferanseretning', 'Sideposisjoner', 'Strekning', 'Kryssystem', 'Sideanlegg',
     'Stedfestinger', 'Stedfestingstyper', 'Stedfestingslengde', 'Lokasjonsgeometri',
     'Geometri', 'Geometrilengde', 'Geometriareal', 'Geometri_SRID', 'Har_egengeometri']
) AS header -- the fixed headers of a feature table around those from the catalogue
FROM (SELECT type_id, count(*) AS n_rows FROM current_rows GROUP BY type_id)
JOIN catalogue_types USING (type_id)
LEFT JOIN pivoted USING (type_id)
LEFT JOIN cells USING (type_id)
