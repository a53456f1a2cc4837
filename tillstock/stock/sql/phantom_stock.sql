WITH sold AS (
    SELECT DISTINCT store_key, prod_key, trans_dt AS cal_dt, true AS has_sold
    FROM pos_sales
    WHERE sales_qty > 0 AND trans_dt <= DATE '2021-02-01' AND prod_key IS NOT NULL
), counts AS (
    SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand
    FROM store_inventory
    WHERE inventory_on_hand_qty IS NOT NULL AND cal_dt <= DATE '2021-02-01'
    GROUP BY ALL
), days AS (
    SELECT *, on_hand > 0 AND is_trading AS is_stocked
    FROM counts
    LEFT JOIN sold USING (store_key, prod_key, cal_dt)
    LEFT JOIN (SELECT DISTINCT store_key, cal_dt, true AS is_trading FROM sold)
        USING (store_key, cal_dt)
    JOIN (SELECT store_key, prod_key, max(cal_dt) AS last_sale_dt FROM sold GROUP BY ALL)
        USING (store_key, prod_key)
), shelves AS (
    SELECT store_key, prod_key, max(cal_dt) AS stock_dt,
           arg_max(on_hand, cal_dt)::DOUBLE AS inventory_on_hand_qty, last_sale_dt,
           count(*) FILTER (is_stocked) AS stocked_days,
           count(*) FILTER (is_stocked AND has_sold) AS selling_days,
           count(*) FILTER (is_stocked AND cal_dt > last_sale_dt) AS silent_days
    FROM days
    GROUP BY ALL
)
SELECT *, pow(1 - selling_days / stocked_days, silent_days) AS chance
FROM shelves
WHERE inventory_on_hand_qty > 0 AND selling_days > 0 AND silent_days > 0 AND chance < 0.001
