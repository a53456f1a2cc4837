-- In hundredths, where halves and quarters are exact as doubles.
WITH weeks AS (
    SELECT yr_num, wk_num, store_key, prod_key, (100 * sum(sales_qty))::DOUBLE AS qty
    FROM (${sales_with_weeks})
    WHERE COLUMNS(['yr_num', 'store_key', 'prod_key', 'sales_qty']) IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(qty) OVER (PARTITION BY store_key, prod_key) AS middle FROM weeks
    QUALIFY count(*) OVER (PARTITION BY store_key, prod_key) >= 8
), spread AS (
    SELECT *, median(abs(qty - middle)) OVER (PARTITION BY store_key, prod_key) AS deviation
    FROM centred
)
SELECT yr_num, wk_num, store_key, prod_key, qty / 100 AS total_sales_qty,
       middle / 100 AS median_qty, deviation / 100 AS mad_qty, (qty - middle) / deviation AS score
FROM spread
WHERE deviation > 0 AND abs(qty - middle) > 5 * deviation
