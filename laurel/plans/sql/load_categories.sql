SELECT row_number() OVER (ORDER BY min(sheet_row)) AS category_id,
       canonical_category AS canonical, class
FROM award_sheet GROUP BY canonical_category, class
