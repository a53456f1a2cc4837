SELECT unload_order, table_name, table_name || '_20210201.csv' AS file_name, rows_unloaded
FROM (VALUES
    (1, 'inventory', (SELECT count(*) FROM store_inventory WHERE cal_dt <= DATE '2021-02-01')),
    (2, 'sales', (SELECT count(*) FROM pos_sales WHERE trans_dt <= DATE '2021-02-01')),
    (3, 'store', (SELECT count(*) FROM stores)),
    (4, 'product', (SELECT count(*) FROM products)),
    (5, 'calendar', (SELECT count(*) FROM fiscal_calendar))
) files (unload_order, table_name, rows_unloaded)
