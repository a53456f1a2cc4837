WITH counts AS (
    SELECT yr_num, wk_num, prod_key, count(*) AS est_lines
    FROM (${sales_with_weeks})
    WHERE yr_num IS NOT NULL AND prod_key IS NOT NULL AND sales_qty > 0
    GROUP BY ALL
)
SELECT yr_num, wk_num,
       (row_number() OVER (weekly ORDER BY est_lines DESC, prod_key))::INT AS rank_no,
       prod_key, est_lines, (sum(est_lines) OVER weekly)::BIGINT AS week_lines
FROM counts
WINDOW weekly AS (PARTITION BY yr_num, wk_num)
QUALIFY rank_no <= 20
