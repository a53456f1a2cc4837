SELECT prod_key,
       count(*) FILTER (promotion = 1) AS promo_days,
       count(*) FILTER (promotion = 0) AS regular_days,
       avg(coalesce(units, 0)) FILTER (promotion = 1) AS promo_units,
       avg(coalesce(units, 0)) FILTER (promotion = 0) AS regular_units,
       avg(coalesce(margin, 0)) FILTER (promotion = 1) AS promo_margin,
       avg(coalesce(margin, 0)) FILTER (promotion = 0) AS regular_margin,
       if(regular_units > 0, promo_units / regular_units, NULL) AS lift
FROM (${stock_days}) LEFT JOIN (${sale_days}) USING (store_key, prod_key, cal_dt)
WHERE flag = 0
GROUP BY prod_key
HAVING promo_days > 0 AND regular_days > 0
