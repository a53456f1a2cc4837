WITH revenues AS (
    SELECT yr_num, wk_num, store_key, prod_key, sum(sales_amt) AS amount
    FROM (${sales_with_weeks})
    WHERE COLUMNS(['yr_num', 'store_key', 'prod_key', 'sales_amt']) IS NOT NULL
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key,
       (row_number() OVER (store_week ORDER BY amount DESC, prod_key))::INT AS rank_no,
       prod_key, prod_name, amount::DOUBLE AS revenue,
       if(sum(amount) OVER store_week > 0, 100 * amount / sum(amount) OVER store_week, NULL)
           AS share_pct
FROM revenues LEFT JOIN products USING (prod_key)
WINDOW store_week AS (PARTITION BY yr_num, wk_num, store_key)
QUALIFY rank_no <= 10
