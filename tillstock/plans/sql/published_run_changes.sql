-- Each run is the weekly fact over the rows that it would have seen.
WITH all_sales AS (FROM pos_sales), all_stock AS (FROM store_inventory), old_run AS (
    WITH pos_sales AS (
        FROM all_sales WHERE trans_dt <= '2020-12-31' AND loaded_at <= '2020-12-31 03:00:00'
    ), store_inventory AS (
        FROM all_stock WHERE cal_dt <= '2020-12-31' AND loaded_at <= '2020-12-31 03:00:00'
    )
    SELECT 'old' AS run, * FROM (${weekly_fact})
), new_run AS (
    WITH pos_sales AS (
        FROM all_sales
        WHERE trans_dt <= '2021-02-01' AND loaded_at <= '2021-02-01 03:00:00'
          AND trans_dt IN (SELECT cal_dt FROM fiscal_calendar)
          AND store_key IN (SELECT store_key FROM stores)
          AND prod_key IN (SELECT prod_key FROM products)
          AND sales_qty IS NOT NULL AND sales_amt IS NOT NULL
    ), store_inventory AS (
        FROM all_stock WHERE cal_dt <= '2021-02-01' AND loaded_at <= '2021-02-01 03:00:00'
    )
    SELECT 'new' AS run, * FROM (${weekly_fact})
), facts AS (
    SELECT run, yr_num, wk_num, store_key, prod_key, MAP {
        'total_sales_qty': total_sales_qty, 'total_sales_amt': total_sales_amt,
        'avg_sales_price': avg_sales_price, 'inventory_on_hand_qty': inventory_on_hand_qty,
        'inventory_on_order_qty': inventory_on_order_qty, 'total_weekly_cost': total_weekly_cost,
        'out_of_stock_pct': out_of_stock_pct, 'total_low_stock_impact': total_low_stock_impact,
        'potential_low_stock_impact': potential_low_stock_impact,
        'no_stock_impact': no_stock_impact, 'low_stock_instances': low_stock_instances,
        'no_stock_instances': no_stock_instances, 'weeks_on_hand_supply': weeks_on_hand_supply
    } AS metrics
    FROM (FROM old_run UNION ALL FROM new_run)
), paired AS (
    SELECT yr_num, wk_num, store_key, prod_key,
           any_value(metrics) FILTER (run = 'old') AS was,
           any_value(metrics) FILTER (run = 'new') AS became
    FROM facts
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed'
                   ELSE 'changed' END AS change_kind,
           [name FOR name IN map_keys(was)
               IF (was[name] IS NULL) <> (became[name] IS NULL)
                  OR abs(was[name] - became[name]) > 0.000001] AS differing
    FROM paired
)
SELECT yr_num, wk_num, store_key, prod_key, change_kind,
       if(change_kind = 'changed', array_to_string(differing, ','), '') AS changed_columns,
       was['total_sales_amt'] AS old_total_sales_amt,
       became['total_sales_amt'] AS new_total_sales_amt,
       was['inventory_on_hand_qty'] AS old_inventory_on_hand_qty,
       became['inventory_on_hand_qty'] AS new_inventory_on_hand_qty
FROM compared
WHERE change_kind <> 'changed' OR len(differing) > 0
