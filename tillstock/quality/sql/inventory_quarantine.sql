WITH counts AS (
    SELECT *, inventory_on_hand_qty AS on_hand, inventory_on_order_qty AS on_order,
           out_of_stock_flg AS flag
    FROM store_inventory
)
SELECT cal_dt, store_key, prod_key, on_hand::DOUBLE AS inventory_on_hand_qty,
       on_order::DOUBLE AS inventory_on_order_qty, out_of_stock_flg, loaded_at, reasons
FROM (
    SELECT *, concat_ws(
        ',',
        if(cal_dt NOT IN (SELECT cal_dt FROM fiscal_calendar), 'date', NULL),
        if(store_key NOT IN (SELECT store_key FROM stores), 'store', NULL),
        if(prod_key NOT IN (SELECT prod_key FROM products), 'product', NULL),
        if(on_hand IS NULL OR on_order IS NULL OR flag IS NULL, 'measure', NULL),
        if(on_hand < 0 OR on_order < 0, 'negative', NULL),
        if(flag NOT IN (0, 1) OR flag = 1 AND on_hand > 0 OR flag = 0 AND on_hand <= 0, 'flag', NULL),
        if(EXISTS (
            FROM counts other
            WHERE other.cal_dt = own.cal_dt AND other.store_key = own.store_key
              AND other.prod_key = own.prod_key AND other.loaded_at >= own.loaded_at
              AND other.on_hand <> own.on_hand
        ), 'conflict', NULL)
    ) AS reasons
    FROM counts own
)
WHERE reasons <> ''
