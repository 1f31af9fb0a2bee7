-- Walk each ticket's links to the first id without a link; a walk that meets a ticket twice has no root.
WITH RECURSIVE {deliveries},
x AS (
    SELECT trim(replace(substr(value, 21, 19), chr(160), ' '), ' ') AS ticket,
           trim(replace(substr(value, 311, 19), chr(160), ' '), ' ') AS original
    FROM details
),
links AS (SELECT ticket, min(original) AS nxt FROM x WHERE length(original) > 0 GROUP BY ticket),
walk(start, here, depth, seen, cycle) AS (
    SELECT ticket, ticket, 0, [ticket], false FROM links
    UNION ALL
    SELECT w.start, l.nxt, w.depth + 1, list_append(w.seen, l.nxt), list_contains(w.seen, l.nxt)
    FROM walk w JOIN links l ON l.ticket = w.here
    WHERE NOT w.cycle
),
ends AS (
    SELECT start, arg_max(here, depth) AS root, max(depth) AS depth, bool_or(cycle) AS cycle FROM walk GROUP BY start
)
SELECT start AS TICKET_ID, CASE WHEN cycle THEN NULL ELSE root END AS root,
       CASE WHEN cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS depth
FROM ends
