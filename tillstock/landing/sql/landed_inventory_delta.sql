WITH files AS (
    SELECT DISTINCT file_name FROM landing_lines
    WHERE regexp_full_match(file_name, 'inventory_[0-9]{8}\.csv')
), records AS (
    SELECT * EXCLUDE (piece_id, line_no) FROM (${landed_inventory})
)
SELECT file_name, cal_dt, count(*) FILTER (change = 'kept') AS kept_rows,
       count(*) FILTER (change = 'added') AS added_rows,
       count(*) FILTER (change = 'removed') AS removed_rows
FROM (${record_changes})
GROUP BY ALL
