SELECT min(sheet_row) AS sheet_row, ceremony, year, class, canonical_category, category, nom_id, film,
       film_id, name, nominees, nominee_ids, winner, detail, note, citation, multifilm_nomination
FROM award_sheet
GROUP BY ceremony, year, class, canonical_category, category, nom_id, film, film_id, name, nominees,
         nominee_ids, winner, detail, note, citation, multifilm_nomination
