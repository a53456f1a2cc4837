WITH sales AS (
    SELECT 'pos_sales' AS table_name, count(*) AS total_rows,
           count(trans_dt) FILTER (trans_dt NOT IN (SELECT cal_dt FROM fiscal_calendar))
               AS unlisted_date,
           count(store_key) FILTER (store_key NOT IN (SELECT store_key FROM stores))
               AS unknown_store,
           count(prod_key) FILTER (prod_key NOT IN (SELECT prod_key FROM products))
               AS unknown_product,
           count(*) FILTER (store_key IS NULL OR prod_key IS NULL OR trans_dt IS NULL) AS null_key,
           count(*) FILTER (sales_mgrn <> sales_amt - sales_cost) AS margin_mismatch,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pos_sales))
               AS repeated_row
    FROM pos_sales
), stock AS (
    SELECT 'store_inventory' AS table_name, count(*) AS total_rows,
           count(*) FILTER (cal_dt NOT IN (SELECT cal_dt FROM fiscal_calendar)) AS unlisted_date,
           count(*) FILTER (store_key NOT IN (SELECT store_key FROM stores)) AS unknown_store,
           count(*) FILTER (prod_key NOT IN (SELECT prod_key FROM products)) AS unknown_product,
           count(*) - count(DISTINCT (cal_dt, store_key, prod_key)) AS repeated_key,
           count(*) FILTER (inventory_on_hand_qty < 0) AS negative_stock,
           count(*) FILTER (out_of_stock_flg = 1 AND inventory_on_hand_qty > 0
                            OR out_of_stock_flg = 0 AND inventory_on_hand_qty <= 0) AS flag_mismatch
    FROM store_inventory
)
SELECT table_name, name AS check_name, value AS failed_rows, total_rows
FROM (
    FROM (UNPIVOT sales ON COLUMNS(* EXCLUDE (table_name, total_rows)))
    UNION ALL
    FROM (UNPIVOT stock ON COLUMNS(* EXCLUDE (table_name, total_rows)))
)
