WITH n AS (
    SELECT lower(regexp_replace(trim(name, ' '), ' {2,}', ' ', 'g')) AS name, count(*) AS ids
    FROM entity WHERE name IS NOT NULL AND name <> 'nan'
    GROUP BY 1
)
SELECT a.name AS name_a, b.name AS name_b, a.ids AS ids_a, b.ids AS ids_b
FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE levenshtein(a.name, b.name) = 1
