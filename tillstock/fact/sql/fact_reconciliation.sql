-- Counts the rows of the as-coded fact itself.
WITH keys AS (
    SELECT yr_num, wk_num, store_key, prod_key, count(*) AS copies,
           coalesce(any_value(total_sales_amt), 0)::DECIMAL(28, 2) AS amount
    FROM (${weekly_fact_as_coded})
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, count(*) AS source_keys, sum(copies)::BIGINT AS fact_rows,
       sum(amount)::DOUBLE AS source_amt, sum(amount * copies)::DOUBLE AS fact_amt
FROM keys
GROUP BY ALL
