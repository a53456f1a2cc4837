WITH lines AS (${sales_with_weeks}),
levels AS (
    SELECT 'week' AS period_level, * EXCLUDE (mnth_num) FROM lines
    UNION ALL BY NAME SELECT 'month' AS period_level, * EXCLUDE (wk_num) FROM lines
    UNION ALL BY NAME SELECT 'year' AS period_level, * EXCLUDE (mnth_num, wk_num) FROM lines
    UNION ALL BY NAME SELECT 'total' AS period_level, * FROM pos_sales
), sums AS (
    SELECT period_level, yr_num, mnth_num, wk_num, sum(coalesce(sales_amt, 0)) AS taken,
           sum(coalesce(sales_cost, 0)) AS goods, sum(coalesce(ship_cost, 0)) AS shipping
    FROM levels
    GROUP BY ALL
)
SELECT period_level, yr_num, mnth_num, wk_num, taken::DOUBLE AS revenue,
       goods::DOUBLE AS goods_cost, shipping::DOUBLE AS shipping_cost,
       (goods + shipping)::DOUBLE AS expenses, (taken - goods - shipping)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct
FROM sums
