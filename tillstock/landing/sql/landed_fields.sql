-- One row per field of each line. The text between two commas joins the field before it while
-- an odd number of quotes has been seen.
WITH parts AS (
    SELECT file_name, piece_id, line_no, unnest(split(line_text, ',')) AS part,
           generate_subscripts(split(line_text, ','), 1) AS part_no
    FROM landing_lines
), quotes AS (
    SELECT *, coalesce(sum(length(part) - length(replace(part, '"', ''))) OVER (
                  PARTITION BY piece_id, line_no ORDER BY part_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
    FROM parts
), placed AS (
    SELECT *, count(*) FILTER (quotes_before % 2 = 0)
                  OVER (PARTITION BY piece_id, line_no ORDER BY part_no) AS place
    FROM quotes
), fields AS (
    SELECT file_name, piece_id, line_no, place, string_agg(part, ',' ORDER BY part_no) AS raw
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (raw), if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS content
FROM fields
