WITH prices AS (
    SELECT store_key, prod_key, trans_dt AS price_dt, sum(sales_amt) / sum(sales_qty) AS unit_price
    FROM pos_sales
    WHERE sales_qty > 0 AND sales_amt > 0
    GROUP BY ALL
)
SELECT c.* EXCLUDE (total_sales_qty), price_dt, unit_price,
       inventory_on_hand_qty * unit_price AS stock_on_hand_amt
FROM (${closing_stock}) c
ASOF LEFT JOIN prices p
  ON p.store_key = c.store_key AND p.prod_key = c.prod_key AND price_dt <= stock_dt
