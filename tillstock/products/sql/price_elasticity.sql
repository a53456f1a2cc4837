WITH weeks AS (
    SELECT yr_num, wk_num, store_key, prod_key,
           ln(sum(sales_amt) / sum(sales_qty)) AS price, ln(sum(sales_qty)) AS quantity
    FROM (${sales_with_weeks})
    WHERE COLUMNS(['yr_num', 'store_key', 'prod_key']) IS NOT NULL
      AND sales_qty > 0 AND sales_amt > 0
    GROUP BY ALL
), centred AS (
    SELECT prod_key, price - avg(price) OVER shelf AS x, quantity - avg(quantity) OVER shelf AS y
    FROM weeks
    WINDOW shelf AS (PARTITION BY store_key, prod_key)
)
SELECT category_name, count(*) AS points,
       CASE WHEN sum(x * x) < 1e-6 THEN NULL WHEN abs(sum(x * y) / sum(x * x)) < 1e-6 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred LEFT JOIN products USING (prod_key)
GROUP BY ALL
