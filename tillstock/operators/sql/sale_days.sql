-- One row per store, product and date with sales.
SELECT store_key, prod_key, trans_dt AS cal_dt,
       sum(sales_qty) AS units, sum(sales_amt) AS amount, sum(sales_mgrn) AS margin
FROM pos_sales
GROUP BY ALL
