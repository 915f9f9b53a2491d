WITH w AS (
    SELECT DISTINCT en.entity_id, ce.edition_id
    FROM entity en
    JOIN nomination_entity x ON x.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE n.won = '1.0' AND ce.edition_id IS NOT NULL
),
r AS (
    SELECT entity_id, edition_id,
           edition_id - row_number() OVER (PARTITION BY entity_id ORDER BY edition_id) AS island
    FROM w
),
runs AS (
    SELECT entity_id, island, count(*) AS length, min(edition_id) AS start FROM r GROUP BY entity_id, island
)
SELECT entity_id, sum(length)::BIGINT AS winning_editions,
       max(length) AS longest_streak,
       CAST(arg_min(start, (-length, start)) AS INTEGER) AS streak_start
FROM runs GROUP BY entity_id
