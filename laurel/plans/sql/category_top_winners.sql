WITH w AS (
    SELECT ce.category_id, en.entity_id, CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
           count(*) AS wins
    FROM entity en
    JOIN nomination_entity x ON x.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE n.won = '1.0'
    GROUP BY ce.category_id, en.entity_id, en.name
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY wins DESC, entity_id) AS INTEGER) AS rank
    FROM w
)
SELECT category_id, entity_id, name, wins, rank FROM r WHERE rank <= 3
