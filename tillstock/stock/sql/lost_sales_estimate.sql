WITH days AS (
    SELECT *, coalesce(amount, 0) AS revenue
    FROM (${stock_days})
    JOIN fiscal_calendar USING (cal_dt)
    LEFT JOIN (${sale_days}) USING (store_key, prod_key, cal_dt)
), usual AS (
    SELECT store_key, prod_key, day_of_wk_num, avg(revenue) AS baseline FROM days WHERE flag = 0
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, prod_key, count(*) AS out_days, sum(baseline) AS expected_amt,
       sum(revenue)::DOUBLE AS actual_amt,
       if(expected_amt - actual_amt < 0.0001, 0, expected_amt - actual_amt) AS lost_amt
FROM days JOIN usual USING (store_key, prod_key, day_of_wk_num)
WHERE flag = 1
GROUP BY yr_num, wk_num, store_key, prod_key
