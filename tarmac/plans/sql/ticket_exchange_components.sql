-- Connected components of tickets joined by original-ticket references; label is the smallest id.
WITH RECURSIVE {deliveries},
x AS (
    SELECT trim(replace(substr(value, 21, 19), chr(160), ' '), ' ') AS ticket,
           trim(replace(substr(value, 311, 19), chr(160), ' '), ' ') AS original
    FROM details
),
e AS (
    SELECT ticket AS a, original AS b FROM x WHERE length(original) > 0
    UNION SELECT original, ticket FROM x WHERE length(original) > 0
),
reach(node, other) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
),
comp AS (SELECT node, min(other COLLATE "C") AS component FROM reach GROUP BY node)
SELECT node AS ticket, component, count(*) OVER (PARTITION BY component) AS size FROM comp
