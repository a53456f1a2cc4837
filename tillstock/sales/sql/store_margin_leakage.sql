WITH lines AS (
    SELECT s.*, sales_qty > 0 AND discount > 0 AND promotion = 0 AS off_promo,
           sales_qty > 0 AND sales_amt < sales_cost AS below_cost, sales_qty < 0 AS returned,
           sales_qty::DECIMAL(36, 2) * sales_price - sales_amt AS given_away
    FROM (${sales_with_weeks}) s
    LEFT JOIN (${stock_days}) d
      ON d.store_key = s.store_key AND d.prod_key = s.prod_key AND d.cal_dt = s.trans_dt
)
SELECT yr_num, wk_num, store_key, count(*) AS line_count,
       count(*) FILTER (off_promo) AS off_promo_lines,
       coalesce(sum(given_away) FILTER (off_promo), 0)::DOUBLE AS off_promo_amt,
       count(*) FILTER (below_cost) AS below_cost_lines,
       coalesce(sum(sales_cost - sales_amt) FILTER (below_cost), 0)::DOUBLE AS below_cost_amt,
       count(*) FILTER (returned) AS return_lines,
       coalesce(sum(-sales_amt) FILTER (returned), 0)::DOUBLE AS return_amt
FROM lines
GROUP BY ALL
