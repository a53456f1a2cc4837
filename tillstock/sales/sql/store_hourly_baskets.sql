WITH receipts AS (
    SELECT trans_id, store_key, trans_dt, day_of_wk_num, count(*) AS lines,
           sum(coalesce(sales_amt, 0)) AS amount,
           min(trans_time // 100) FILTER (trans_time BETWEEN 0 AND 2359 AND trans_time % 100 < 60)
               AS hour_num
    FROM (${sales_with_weeks})
    WHERE store_key IS NOT NULL AND yr_num IS NOT NULL
    GROUP BY ALL
)
SELECT store_key, day_of_wk_num, hour_num, count(*) AS receipts, sum(lines)::BIGINT AS line_count,
       sum(amount)::DOUBLE AS revenue, avg(amount) AS avg_basket_amt
FROM receipts
GROUP BY ALL
