WITH named AS (
    SELECT entity_id, name FROM entity WHERE name IS NOT NULL AND name <> 'nan'
),
firsts AS (
    SELECT split_part(lower(trim(replace(replace(name, 'Dr. ', ''), 'DR. ', ''), ' ')), ' ', 1) AS first_name
    FROM named
),
excluded AS (
    SELECT DISTINCT lower(split_part(trim(name, ' '), ' ', 1)) AS w
    FROM named WHERE lower(entity_id) LIKE 'co%'
)
SELECT first_name, count(*) AS n
FROM firsts
WHERE first_name <> '' AND first_name NOT IN (SELECT w FROM excluded)
GROUP BY first_name
ORDER BY n DESC, first_name
LIMIT 20
