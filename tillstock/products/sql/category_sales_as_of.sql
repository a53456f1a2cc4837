SELECT yr_num, wk_num, category_name, count(*) AS line_count,
       coalesce(sum(sales_amt), 0)::DOUBLE AS revenue,
       coalesce(sum(sales_qty::DECIMAL(36, 2) * list_price), 0)::DOUBLE AS list_value
FROM (${sales_with_weeks}) s
ASOF LEFT JOIN product_snapshots p ON p.prod_key = s.prod_key AND snapshot_dt <= trans_dt
GROUP BY ALL
