WITH expected AS (
    SELECT 'sales_' AS prefix, column_name, column_type FROM (DESCRIBE pos_sales)
    UNION ALL SELECT 'inventory_', column_name, column_type FROM (DESCRIBE store_inventory)
), cells AS (
    SELECT l.file_name, column_name, content,
           CASE column_type WHEN 'DATE' THEN dated IS NOT NULL WHEN 'INTEGER' THEN whole IS NOT NULL
                WHEN 'BIGINT' THEN content IS NOT NULL ELSE measure IS NOT NULL END AS is_read
    FROM landing_lines l
    JOIN expected ON starts_with(l.file_name, prefix) AND column_name <> 'loaded_at'
    LEFT JOIN (${landed_values}) v
      ON v.piece_id = l.piece_id AND v.line_no = l.line_no AND v.name = column_name
    WHERE l.line_no > 1 AND line_text <> ''
)
SELECT file_name, column_name, count(*) FILTER (is_read) AS read_values,
       count(*) FILTER (content IS NULL) AS blank_values,
       count(content) FILTER (NOT is_read) AS unreadable_values
FROM cells
GROUP BY ALL
