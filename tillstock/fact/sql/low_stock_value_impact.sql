SELECT yr_num, wk_num, s.store_key, s.prod_key, count(*) AS low_lines,
       sum(sales_amt)::DOUBLE AS low_sales_amt,
       sum(greatest(on_hand, 0)::DOUBLE * sales_amt / sales_qty) AS stock_on_hand_amt,
       low_sales_amt - stock_on_hand_amt AS impact_amt
FROM (${sales_with_weeks}) s
JOIN (${stock_days}) d
  ON d.store_key = s.store_key AND d.prod_key = s.prod_key AND d.cal_dt = s.trans_dt
WHERE yr_num IS NOT NULL AND sales_qty > 0 AND sales_amt > 0 AND on_hand < sales_qty
GROUP BY yr_num, wk_num, s.store_key, s.prod_key
