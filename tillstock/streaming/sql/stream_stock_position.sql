WITH winners AS (
    SELECT * FROM store_inventory
    WHERE cal_dt <= loaded_at::DATE
    QUALIFY (cal_dt, loaded_at) = max((cal_dt, loaded_at)) OVER (PARTITION BY store_key, prod_key)
)
SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty)::DOUBLE AS inventory_on_hand_qty,
       max(inventory_on_order_qty)::DOUBLE AS inventory_on_order_qty,
       max(out_of_stock_flg) AS out_of_stock_flg, max(next_delivery_dt) AS next_delivery_dt
FROM winners
GROUP BY ALL
