-- All the values whose quantiles are estimated.
SELECT yr_num, wk_num, category_name,
       list_sort(list(inventory_on_hand_qty / total_sales_qty)) AS supplies
FROM (${closing_stock}) LEFT JOIN products USING (prod_key)
WHERE inventory_on_hand_qty IS NOT NULL AND total_sales_qty > 0
GROUP BY ALL
