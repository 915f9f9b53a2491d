WITH l AS (
    SELECT x.nomination_id, x.entity_id, n.won = '1.0' AS won
    FROM nomination_entity x
    JOIN entity en ON en.entity_id = x.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
),
p AS (
    SELECT a.entity_id AS entity_id, b.entity_id AS partner_id, count(*) AS shared_nominations,
           count(*) FILTER (WHERE a.won) AS shared_wins
    FROM l a JOIN l b ON a.nomination_id = b.nomination_id AND a.entity_id <> b.entity_id
    GROUP BY a.entity_id, b.entity_id
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY entity_id
                   ORDER BY shared_nominations DESC, shared_wins DESC, partner_id) AS INTEGER) AS rank
    FROM p
)
SELECT entity_id, partner_id, shared_nominations, shared_wins, rank FROM r WHERE rank <= 5
