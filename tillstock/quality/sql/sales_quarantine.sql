SELECT trans_id, s.prod_key, s.store_key, trans_dt,
       sales_qty::DOUBLE AS sales_qty, sales_amt::DOUBLE AS sales_amt,
       concat_ws(',', if(c.cal_dt IS NULL, 'date', NULL), if(t.store_key IS NULL, 'store', NULL),
                 if(p.prod_key IS NULL, 'product', NULL),
                 if(sales_qty IS NULL OR sales_amt IS NULL, 'measure', NULL)) AS reasons
FROM pos_sales s
LEFT JOIN fiscal_calendar c ON c.cal_dt = s.trans_dt
LEFT JOIN stores t ON t.store_key = s.store_key
LEFT JOIN products p ON p.prod_key = s.prod_key
WHERE reasons <> ''
