WITH l AS (
    SELECT x.nomination_id, x.entity_id, n.won = '1.0' AS won
    FROM nomination_entity x
    JOIN entity en ON en.entity_id = x.entity_id
    JOIN nomination n ON n.nomination_id = x.nomination_id
)
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS shared_nominations,
       count(*) FILTER (WHERE a.won) AS shared_wins
FROM l a JOIN l b ON a.nomination_id = b.nomination_id AND a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id
