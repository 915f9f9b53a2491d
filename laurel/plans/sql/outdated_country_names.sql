WITH RECURSIVE hop AS (
    -- Per name and edition the first rename, and the edition of the name's rename before it.
    SELECT former_name, edition_id, arg_min(current_name, rename_id) AS current_name,
           coalesce(lag(edition_id) OVER (PARTITION BY former_name ORDER BY edition_id), -1) AS earlier
    FROM country_renames GROUP BY former_name, edition_id
),
entered AS (
    SELECT row_number() OVER () AS k, n.nomination_id, ce.edition_id, trim(split_part(n.name, ';', 1)) AS entered_name
    FROM nomination n JOIN category_edition ce USING (category_edition_id)
    WHERE ce.category_id = 46 AND n.name <> 'nan' AND ce.edition_id IS NOT NULL
),
walk AS (
    SELECT k, edition_id, entered_name AS name, -1 AS since FROM entered
    UNION ALL
    SELECT w.k, w.edition_id, h.current_name, h.edition_id
    FROM walk w JOIN hop h ON h.former_name = w.name AND h.edition_id <= w.edition_id
                          AND h.edition_id > w.since AND h.earlier <= w.since
),
final AS (SELECT k, arg_max(name, since) AS valid_name FROM walk GROUP BY k)
SELECT nomination_id, edition_id, entered_name, valid_name
FROM entered JOIN final USING (k)
WHERE valid_name <> entered_name
