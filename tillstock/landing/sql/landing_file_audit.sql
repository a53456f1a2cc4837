WITH fields AS (${landed_fields}),
lines AS (
    SELECT file_name, piece_id, line_no, line_text, count(*) AS width
    FROM landing_lines JOIN fields USING (file_name, piece_id, line_no)
    GROUP BY ALL
), compared AS (
    SELECT *, width - max(if(line_no = 1, width, 0)) OVER (PARTITION BY file_name, piece_id)
                  AS surplus
    FROM lines
), pieces AS (
    SELECT file_name, piece_id, count(*) FILTER (line_no <> 1) AS data_lines,
           count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
           count(*) FILTER (line_text <> '' AND surplus < 0) AS short_lines,
           count(*) FILTER (line_text <> '' AND surplus > 0) AS long_lines
    FROM compared
    GROUP BY ALL
), required AS (
    SELECT 'sales_' AS prefix, column_name FROM (DESCRIBE pos_sales)
    UNION ALL SELECT 'inventory_', column_name FROM (DESCRIBE store_inventory)
), absent AS (
    SELECT file_name, piece_id, column_name
    FROM pieces JOIN required ON starts_with(file_name, prefix) AND column_name <> 'loaded_at'
    EXCEPT SELECT file_name, piece_id, lower(content) FROM fields WHERE line_no = 1
), lacking AS (
    SELECT file_name, piece_id, string_agg(column_name, ',' ORDER BY column_name) AS listed
    FROM absent
    GROUP BY ALL
)
SELECT pieces.*, coalesce(listed, '') AS missing_columns,
       listed IS NULL AND short_lines = 0 AND long_lines = 0 AS sound
FROM pieces LEFT JOIN lacking USING (file_name, piece_id)
