WITH s AS (
    SELECT CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
           count(*) AS nominations, count(*) FILTER (WHERE n.won = '1.0') AS wins, en.entity_id
    FROM entity en
    JOIN nomination_entity l ON l.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = l.nomination_id
    GROUP BY en.entity_id, en.name
)
SELECT name, nominations, wins, entity_id,
       CAST((200 * wins + nominations) // (2 * nominations) AS DOUBLE) AS rate
FROM s WHERE wins >= 1 AND nominations >= 1
ORDER BY wins DESC, nominations DESC, entity_id
LIMIT 20
