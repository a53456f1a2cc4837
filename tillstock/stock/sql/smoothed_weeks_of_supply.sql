-- The recurrence written out as a weighted sum of all weeks so far.
WITH weeks AS (
    SELECT *, greatest(coalesce(total_sales_qty, 0), 0) AS sold_qty,
           row_number() OVER (PARTITION BY store_key, prod_key ORDER BY yr_num, wk_num) AS n
    FROM (${closing_stock})
), smoothed AS (
    SELECT w.yr_num, w.wk_num, store_key, prod_key, w.sold_qty,
           sum(past.sold_qty * if(past.n = 1, 1, 0.3) * pow(0.7, w.n - past.n)) AS smoothed_qty,
           w.inventory_on_hand_qty
    FROM weeks w JOIN weeks past USING (store_key, prod_key)
    WHERE past.n <= w.n
    GROUP BY ALL
)
SELECT *, inventory_on_hand_qty / nullif(smoothed_qty, 0) AS weeks_of_supply FROM smoothed
