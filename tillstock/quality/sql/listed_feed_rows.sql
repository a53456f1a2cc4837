-- The rows of both feeds whose date the calendar lists.
SELECT * FROM (
    SELECT 'sales' AS feed, store_key, trans_dt AS cal_dt, loaded_at FROM pos_sales
    UNION ALL SELECT 'inventory', store_key, cal_dt, loaded_at FROM store_inventory
) SEMI JOIN fiscal_calendar USING (cal_dt)
