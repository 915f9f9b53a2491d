WITH l AS (
    SELECT en.entity_id, ce.edition_id, bool_or(n.won = '1.0') AS won
    FROM entity en
    JOIN nomination_entity x ON x.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE ce.edition_id IS NOT NULL
    GROUP BY en.entity_id, ce.edition_id
),
f AS (SELECT entity_id, min(edition_id) AS first_edition FROM l GROUP BY entity_id)
SELECT l.edition_id, count(*) AS entities,
       count(*) FILTER (WHERE l.edition_id = f.first_edition) AS newcomers,
       count(*) FILTER (WHERE l.edition_id = f.first_edition AND l.won) AS newcomer_winners
FROM l JOIN f USING (entity_id)
GROUP BY l.edition_id
