SELECT nullif(COLUMNS(*)::VARCHAR, ''), 20210201 AS run_date FROM products
