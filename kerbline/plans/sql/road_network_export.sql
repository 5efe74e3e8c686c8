-- uses: delivered_segments
SELECT page_id, pos, segment_id, veglenkesekvensid, startposisjon, sluttposisjon, startnode,
       sluttnode, type, detaljniva, fylke, kommune, startdato, sluttdato, lengde, geometri.wkt,
       geometri.srid, vegsystemreferanse.vegsystem.vegkategori, vegsystemreferanse.vegsystem.nummer,
       vegsystemreferanse.kortform
FROM delivered_segments WHERE is_page AND is_drivable AND NOT terminal
