-- Airports reachable from each airport over directed coupon legs, with the fewest legs.
WITH RECURSIVE {deliveries},
e AS (
    SELECT DISTINCT trim(replace(substr(value, 345, 3), chr(160), ' '), ' ') AS o,
                    trim(replace(substr(value, 348, 3), chr(160), ' '), ' ') AS d
    FROM details
),
edges AS (SELECT o, d FROM e WHERE length(o) > 0 AND length(d) > 0 AND o <> d),
bfs(origin, destination, legs) AS (
    SELECT o, d, 1 FROM edges
    UNION
    SELECT b.origin, edges.d, b.legs + 1 FROM bfs b JOIN edges ON edges.o = b.destination
    WHERE b.legs < (SELECT count(DISTINCT o) FROM edges)
)
SELECT origin, destination, CAST(min(legs) AS INTEGER) AS legs FROM bfs WHERE origin <> destination
GROUP BY origin, destination
