-- Deliveries no earlier load recorded, numbered oldest first.
WITH {deliveries}
SELECT source, bytes, modified_at,
       CAST(row_number() OVER (ORDER BY modified_at, source) AS INTEGER) AS position
FROM deliveries WHERE source NOT IN (SELECT SOURCE FROM load_audit)
