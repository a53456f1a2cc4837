WITH sold AS (
    SELECT store_key, yr_num, wk_num, sum(sales_amt) AS amount
    FROM (${sales_with_weeks})
    WHERE store_key IS NOT NULL AND yr_num IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT store_key, min([yr_num, wk_num]) AS first_week, max([yr_num, wk_num]) AS last_week
    FROM sold
    GROUP BY ALL
), series AS (
    SELECT store_key, yr_num, wk_num, coalesce(amount, 0) AS amount
    FROM spans
    JOIN (SELECT DISTINCT yr_num, wk_num FROM fiscal_calendar)
      ON [yr_num, wk_num] BETWEEN first_week AND last_week
    LEFT JOIN sold USING (store_key, yr_num, wk_num)
), trend AS (
    SELECT store_key, yr_num, wk_num, amount::DOUBLE AS revenue,
           (lag(amount) OVER weeks)::DOUBLE AS prev_revenue,
           avg(amount) OVER (weeks ROWS 3 PRECEDING) AS avg_4_weeks,
           (sum(amount) OVER (PARTITION BY store_key, yr_num ORDER BY wk_num))::DOUBLE AS ytd
    FROM series
    WINDOW weeks AS (PARTITION BY store_key ORDER BY yr_num, wk_num)
)
SELECT store_key, yr_num, wk_num, revenue, prev_revenue,
       if(prev_revenue > 0, 100 * (revenue - prev_revenue) / prev_revenue, NULL) AS growth_pct,
       avg_4_weeks, ytd AS ytd_revenue
FROM trend
