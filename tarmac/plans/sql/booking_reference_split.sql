-- Booking reference split at '/' into reservation code and airline system data.
WITH {deliveries},
c AS (SELECT source, line_number, substr(value, 104, 13) AS c FROM details),
p AS (
    SELECT *, string_split(regexp_replace(c, '/+$', ''), '/') AS parts,
           regexp_full_match(c, '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
               AS blank
    FROM c
)
SELECT source, line_number,
       CASE WHEN blank THEN NULL
            WHEN len(parts) = 2 THEN CASE WHEN regexp_full_match(parts[1], '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') THEN '' ELSE parts[1] END
            ELSE c END AS PNR_REFERENCE,
       CASE WHEN blank THEN NULL
            WHEN len(parts) = 2 THEN CASE WHEN regexp_full_match(parts[2], '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') THEN '' ELSE parts[2] END
            END AS AIRLINE_SYSTEM_DATA
FROM p
