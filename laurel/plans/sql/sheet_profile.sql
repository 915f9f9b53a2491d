SELECT 'sheet_row' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sheet_row IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT sheet_row IS NULL THEN sheet_row END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'ceremony' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ceremony IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT ceremony IS NULL THEN ceremony END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'year' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE year IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT year IS NULL THEN year END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'class' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE class IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT class IS NULL THEN class END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'canonical_category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE canonical_category IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT canonical_category IS NULL THEN canonical_category END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE category IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT category IS NULL THEN category END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'nom_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE nom_id IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT nom_id IS NULL THEN nom_id END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'film' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE film IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT film IS NULL THEN film END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'film_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE film_id IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT film_id IS NULL THEN film_id END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE name IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT name IS NULL THEN name END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'nominees' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE nominees IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT nominees IS NULL THEN nominees END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'nominee_ids' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE nominee_ids IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT nominee_ids IS NULL THEN nominee_ids END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'winner' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE (winner IS NULL OR isnan(winner))) AS missing,
       count(DISTINCT CASE WHEN NOT (winner IS NULL OR isnan(winner)) THEN winner END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'detail' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE detail IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT detail IS NULL THEN detail END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'note' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE note IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT note IS NULL THEN note END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'citation' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE citation IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT citation IS NULL THEN citation END) AS distinct_values FROM award_sheet
UNION ALL
SELECT 'multifilm_nomination' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE (multifilm_nomination IS NULL OR isnan(multifilm_nomination))) AS missing,
       count(DISTINCT CASE WHEN NOT (multifilm_nomination IS NULL OR isnan(multifilm_nomination)) THEN multifilm_nomination END) AS distinct_values FROM award_sheet
