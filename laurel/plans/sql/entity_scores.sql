WITH l AS (
    SELECT en.entity_id, CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
           n.won = '1.0' AS won, ce.edition_id, ce.category_id
    FROM entity en
    JOIN nomination_entity x ON x.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
    LEFT JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
),
s AS (
    SELECT entity_id, name, count(*) AS nominations, count(*) FILTER (WHERE won) AS wins,
           count(DISTINCT CASE WHEN won THEN category_id END) AS won_categories,
           min(edition_id) AS first_edition, max(edition_id) AS last_edition
    FROM l GROUP BY entity_id, name
)
SELECT entity_id, name, nominations, wins,
       CAST((200 * wins + nominations) // (2 * nominations) AS DOUBLE) AS rate,
       won_categories, first_edition, last_edition
FROM s
