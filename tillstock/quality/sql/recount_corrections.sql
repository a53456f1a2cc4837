WITH days AS (
    SELECT yr_num, wk_num, store_key, prod_key, cal_dt,
           count(DISTINCT inventory_on_hand_qty) AS results,
           max(inventory_on_hand_qty) AS greatest_count,
           last(inventory_on_hand_qty ORDER BY loaded_at, inventory_on_hand_qty) AS last_count
    FROM (${stock_with_weeks})
    WHERE yr_num IS NOT NULL AND inventory_on_hand_qty IS NOT NULL
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, count(*) AS counted_days,
       count(*) FILTER (results > 1) AS conflicting_days,
       count(*) FILTER (greatest_count > last_count) AS overstated_days,
       sum(greatest_count - last_count)::DOUBLE AS overstated_qty
FROM days
GROUP BY ALL
