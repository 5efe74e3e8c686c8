-- uses: contacts
SELECT wkt, gap, area, len(path)::INT AS n_points, is_simple AND len(path) >= 4 AS is_valid,
       if(len(path[1]) = 3, 'POLYGON Z ((', 'POLYGON ((')
       || array_to_string([array_to_string(vertex, ' ') FOR vertex IN path], ', ')
       || '))' AS polygon_wkt
FROM contacts WHERE as_ring
