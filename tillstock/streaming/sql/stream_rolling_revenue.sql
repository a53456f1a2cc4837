SELECT store_key, trans_dt + ahead::INT AS end_dt, count(*) AS line_count,
       sum(coalesce(sales_amt, 0))::DOUBLE AS revenue,
       sum(coalesce(sales_cost, 0) + coalesce(ship_cost, 0))::DOUBLE AS expenses
FROM (SELECT *, unnest(range(7)) AS ahead FROM pos_sales WHERE trans_dt IS NOT NULL)
GROUP BY ALL
