WITH lows AS (
    SELECT DISTINCT yr_num, wk_num, store_key, prod_key, low_stock_flg FROM (${same_day_pairs})
), cells AS (
    SELECT yr_num, wk_num, store_key, prod_key, low_stock_flg, out_of_stock_flg, count(*) AS n
    FROM lows JOIN (${stock_with_weeks}) USING (yr_num, wk_num, store_key, prod_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (n),
       (n * (low_stock_flg + out_of_stock_flg))::DOUBLE AS total_low_stock_impact,
       (sum(out_of_stock_flg) OVER (PARTITION BY yr_num, wk_num, store_key, prod_key))::DOUBLE
           AS no_stock_instances
FROM cells
