WITH sold AS (
    SELECT store_key, sum(sales_amt) AS taken,
           sum(coalesce(sales_cost, 0) + coalesce(ship_cost, 0)) AS spent
    FROM pos_sales
    GROUP BY ALL
), days AS (
    SELECT *, EXISTS (
        FROM pos_sales s
        WHERE s.store_key = d.store_key AND s.prod_key = d.prod_key AND s.trans_dt = d.cal_dt
          AND s.sales_qty > d.on_hand
    ) AS is_low
    FROM (${stock_days}) d
), stocked AS (
    SELECT store_key, count(*) AS counted, count(*) FILTER (flag = 1) AS sold_out,
           count(*) FILTER (is_low) AS low, sum(waste) AS wasted, 100 * sold_out / counted AS pct
    FROM days SEMI JOIN stores USING (store_key)
    GROUP BY store_key
)
SELECT store_key, store_name, region_name, coalesce(taken, 0)::DOUBLE AS revenue,
       coalesce(spent, 0)::DOUBLE AS expenses,
       100 * (revenue - expenses) / nullif(revenue, 0) AS margin_pct,
       coalesce(counted, 0) AS stock_days, coalesce(sold_out, 0) AS out_days,
       coalesce(low, 0) AS low_days, coalesce(wasted, 0)::DOUBLE AS waste_qty,
       pct AS out_of_stock_pct,
       if(pct IS NULL, NULL, 1 + (SELECT count(*) FROM stocked worse WHERE worse.pct > s.pct))::INT
           AS stockout_rank
FROM stores LEFT JOIN sold USING (store_key) LEFT JOIN stocked s USING (store_key)
