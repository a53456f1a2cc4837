WITH lines AS (
    SELECT yr_num, mnth_num, region_name, category_name, coalesce(sales_amt, 0) AS taken,
           coalesce(sales_cost, 0) + coalesce(ship_cost, 0) AS spent
    FROM (${sales_with_weeks})
    LEFT JOIN stores USING (store_key)
    LEFT JOIN products USING (prod_key)
), levels AS (
    SELECT 'region_category' AS group_level, * FROM lines
    UNION ALL BY NAME SELECT 'region' AS group_level, * EXCLUDE (category_name) FROM lines
    UNION ALL BY NAME SELECT 'category' AS group_level, * EXCLUDE (region_name) FROM lines
    UNION ALL BY NAME SELECT 'all' AS group_level, * EXCLUDE (region_name, category_name) FROM lines
)
SELECT yr_num, mnth_num, group_level, region_name, category_name, sum(taken)::DOUBLE AS revenue,
       sum(spent)::DOUBLE AS expenses, sum(taken - spent)::DOUBLE AS profit
FROM levels
GROUP BY ALL
