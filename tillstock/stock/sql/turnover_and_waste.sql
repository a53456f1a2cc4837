SELECT yr_num, mnth_num, store_key, category_name, count(*) AS stock_days,
       sum(if(on_hand > 0, on_hand, 0))::DOUBLE AS held_qty,
       sum(coalesce(units, 0))::DOUBLE AS sold_qty, sum(coalesce(waste, 0))::DOUBLE AS waste_qty,
       if(sold_qty > 0, held_qty / sold_qty, NULL) AS days_of_cover,
       if(sold_qty + waste_qty > 0, 100 * waste_qty / (sold_qty + waste_qty), NULL) AS waste_pct
FROM (${stock_days})
JOIN fiscal_calendar USING (cal_dt)
LEFT JOIN (${sale_days}) USING (store_key, prod_key, cal_dt)
LEFT JOIN products USING (prod_key)
GROUP BY yr_num, mnth_num, store_key, category_name
