deliveries AS (
    SELECT path AS source, bytes, modified_at
    FROM landing_files
    WHERE len(string_split(path, '/')) >= 2
      AND string_split(path, '/')[-1] = string_split(path, '/')[-2]
),
lines AS (
    SELECT source, line_number, value FROM landing_lines
    WHERE source IN (SELECT source FROM deliveries)
),
details AS (
    SELECT source, line_number, value FROM lines
    WHERE starts_with(value, '2') AND length(value) >= 638
)
