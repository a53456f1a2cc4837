WITH shelves AS (
    SELECT store_key, prod_key, min(cal_dt) AS first_dt, max(cal_dt) AS stock_dt,
           last(on_hand ORDER BY cal_dt)::DOUBLE AS inventory_on_hand_qty
    FROM (${stock_days})
    WHERE cal_dt <= DATE '2021-02-01'
    GROUP BY ALL
), sold AS (
    SELECT store_key, prod_key, max(trans_dt) AS last_sale_dt FROM pos_sales
    WHERE sales_qty > 0 AND trans_dt <= DATE '2021-02-01'
    GROUP BY ALL
)
SELECT store_key, prod_key, stock_dt, inventory_on_hand_qty, last_sale_dt,
       (DATE '2021-02-01' - coalesce(last_sale_dt, first_dt))::INT AS idle_days,
       inventory_on_hand_qty * list_price AS list_value
FROM shelves LEFT JOIN sold USING (store_key, prod_key) LEFT JOIN products USING (prod_key)
WHERE inventory_on_hand_qty > 0 AND idle_days >= 28
