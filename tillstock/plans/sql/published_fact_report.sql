WITH sales_so_far AS (
    SELECT * FROM pos_sales WHERE trans_dt <= DATE '2021-02-01'
), stock_so_far AS (
    SELECT * FROM store_inventory WHERE cal_dt <= DATE '2021-02-01'
), fact AS (
    WITH pos_sales AS (SELECT * FROM sales_so_far), store_inventory AS (SELECT * FROM stock_so_far)
    SELECT * FROM (${weekly_fact})
)
SELECT yr_num, wk_num, nullif(s.region_name, '') AS region_name,
       nullif(p.category_name, '') AS category_name, count(*) AS fact_rows,
       round(sum(total_sales_amt), 2) AS total_sales_amt,
       round(sum(total_weekly_cost), 2) AS total_weekly_cost,
       round(sum(inventory_on_hand_qty), 2) AS inventory_on_hand_qty,
       round(sum(potential_low_stock_impact), 2) AS potential_low_stock_impact,
       round(sum(no_stock_impact), 2) AS no_stock_impact,
       sum(no_stock_instances)::BIGINT AS no_stock_instances
FROM fact LEFT JOIN stores s USING (store_key) LEFT JOIN products p USING (prod_key)
GROUP BY ALL
