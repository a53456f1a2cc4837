-- One row per field that is named and not blank, read in each of the ways a column can be.
WITH fields AS (${landed_fields}),
given AS (
    SELECT f.file_name, f.piece_id, f.line_no, lower(h.content) AS name, f.content,
           trim(f.content, ' ') AS trimmed
    FROM fields f JOIN fields h USING (file_name, piece_id, place)
    WHERE h.line_no = 1 AND f.line_no > 1 AND f.content NOT IN ('', '\N')
), numerals AS (
    SELECT *, if(regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                 trimmed, NULL) AS numeral
    FROM given
)
SELECT file_name, piece_id, line_no, name, content,
       try_cast(numeral AS DECIMAL(18, 2)) AS measure,
       if(try_cast(numeral AS DOUBLE) % 1 = 0, try_cast(measure AS INT), NULL) AS whole,
       if(regexp_full_match(trimmed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND trimmed >= '0001',
          try_cast(trimmed AS DATE), NULL) AS dated
FROM numerals
