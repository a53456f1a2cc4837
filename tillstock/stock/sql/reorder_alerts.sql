WITH newest AS (
    SELECT *, if(next_delivery_dt > cal_dt, next_delivery_dt - cal_dt, 7)::INT AS wait_days
    FROM (${stock_days})
    WHERE cal_dt BETWEEN DATE '2021-02-01' - 6 AND DATE '2021-02-01'
    QUALIFY cal_dt = max(cal_dt) OVER (PARTITION BY store_key, prod_key)
), rates AS (
    SELECT store_key, prod_key, cal_dt, on_hand, wait_days, sum(sales_qty) AS sold
    FROM newest JOIN pos_sales USING (store_key, prod_key)
    WHERE trans_dt BETWEEN cal_dt - 27 AND cal_dt
    GROUP BY ALL
)
SELECT store_key, prod_key, cal_dt AS stock_dt, on_hand::DOUBLE AS inventory_on_hand_qty,
       sold::DOUBLE AS sold_28_days, wait_days,
       (sold * wait_days - 28 * on_hand) / 28 AS shortfall_qty
FROM rates
WHERE sold > 0 AND sold * wait_days > 28 * on_hand
