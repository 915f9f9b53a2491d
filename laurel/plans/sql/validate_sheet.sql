SELECT sheet_row, 'bad_year' AS problem FROM award_sheet WHERE NOT coalesce(regexp_matches(year, '^[0-9]{4}'), false)
UNION ALL
SELECT sheet_row, 'bad_winner' FROM award_sheet WHERE NOT (winner IS NULL OR isnan(winner) OR winner = 1.0)
UNION ALL
SELECT sheet_row, 'bad_multi' FROM award_sheet
WHERE NOT (multifilm_nomination IS NULL OR isnan(multifilm_nomination) OR multifilm_nomination = 1.0)
UNION ALL
SELECT sheet_row, 'film_without_id' FROM award_sheet WHERE film IS NOT NULL AND film_id IS NULL
UNION ALL
SELECT sheet_row, 'id_without_film' FROM award_sheet WHERE film IS NULL AND film_id IS NOT NULL
UNION ALL
SELECT sheet_row, 'bad_nominee_id' FROM award_sheet
WHERE nominee_ids IS NOT NULL AND len(list_filter(string_split(nominee_ids, ','), lambda x:
      NOT (trim(x, ' ') = '?' OR lower(trim(x, ' ')) LIKE 'nm%' OR lower(trim(x, ' ')) LIKE 'co%'
           OR lower(trim(x, ' ')) LIKE 'nn%'))) > 0
UNION ALL
SELECT sheet_row, 'empty_nominee' FROM award_sheet
WHERE nominees IS NOT NULL AND len(list_filter(string_split(nominees, ','), lambda x: trim(x, ' ') = '')) > 0
