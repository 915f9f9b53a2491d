WITH l AS (
    SELECT x.entity_id, ce.edition_id, ce.category_id, coalesce(n.won = '1.0', false) AS won
    FROM nomination_entity x
    JOIN nomination n ON n.nomination_id = x.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE x.entity_id IN (SELECT entity_id FROM entity)
      AND ce.edition_id IS NOT NULL AND ce.category_id IS NOT NULL
),
f AS (SELECT *, edition_id = min(edition_id) OVER (PARTITION BY entity_id) AS first_time FROM l),
s AS (
    SELECT category_id,
           count(*) FILTER (WHERE first_time) AS nn, count(*) FILTER (WHERE first_time AND won) AS nw,
           count(*) FILTER (WHERE NOT first_time) AS rn, count(*) FILTER (WHERE NOT first_time AND won) AS rw
    FROM f GROUP BY category_id
)
SELECT category_id, nn AS newcomer_nominations, nw AS newcomer_wins,
       CASE WHEN nn > 0 THEN CAST((200 * nw + nn) // (2 * nn) AS DOUBLE) END AS newcomer_rate,
       rn AS returning_nominations, rw AS returning_wins,
       CASE WHEN rn > 0 THEN CAST((200 * rw + rn) // (2 * rn) AS DOUBLE) END AS returning_rate
FROM s
