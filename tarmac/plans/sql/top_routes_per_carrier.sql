-- The five routes with most coupons per marketing carrier; ties to the smaller origin, then destination.
WITH {deliveries}, {coupons},
routes AS (
    SELECT marketing_carrier AS carrier, origin, destination, count(*) AS coupons
    FROM coupons GROUP BY marketing_carrier, origin, destination
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY coupons DESC, origin COLLATE "C", destination COLLATE "C")
              AS rank
    FROM routes
)
SELECT carrier, CAST(rank AS INTEGER) AS rank, origin, destination, coupons FROM ranked WHERE rank <= 5
