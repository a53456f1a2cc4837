WITH days AS (
    SELECT * FROM (${stock_days}) JOIN fiscal_calendar USING (cal_dt)
), stock AS (
    SELECT yr_num, wk_num, store_key, prod_key,
           last(on_hand ORDER BY cal_dt)::DOUBLE AS on_hand,
           last(on_order ORDER BY cal_dt)::DOUBLE AS on_order,
           count(*) FILTER (flag = 1) AS out_days
    FROM days
    GROUP BY ALL
), impacts AS (
    SELECT yr_num, wk_num, d.store_key, d.prod_key,
           count(DISTINCT cal_dt) FILTER (sales_qty > on_hand) AS low_days,
           coalesce(sum(sales_amt - on_hand) FILTER (sales_qty > on_hand), 0)::DOUBLE AS low_amt,
           coalesce(sum(sales_amt) FILTER (flag = 1), 0)::DOUBLE AS out_amt
    FROM days d
    LEFT JOIN pos_sales s
      ON s.store_key = d.store_key AND s.prod_key = d.prod_key AND s.trans_dt = d.cal_dt
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, prod_key, total_sales_qty, total_sales_amt, avg_sales_price,
       on_hand AS inventory_on_hand_qty, on_order AS inventory_on_order_qty, total_weekly_cost,
       100 * out_days / 7 AS out_of_stock_pct, out_days + low_days AS total_low_stock_impact,
       low_amt AS potential_low_stock_impact, out_amt AS no_stock_impact,
       low_days AS low_stock_instances, out_days AS no_stock_instances,
       on_hand / nullif(total_sales_qty, 0) AS weeks_on_hand_supply
FROM (${weekly_sales})
LEFT JOIN stock USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN impacts USING (yr_num, wk_num, store_key, prod_key)
