WITH days AS (${stock_days}),
balanced AS (
    SELECT *, on_hand - opening + coalesce(waste, 0) + coalesce(units, 0) AS residual
    FROM days
    JOIN (SELECT store_key, prod_key, cal_dt + 1 AS cal_dt, on_hand AS opening FROM days)
        USING (store_key, prod_key, cal_dt)
    JOIN fiscal_calendar USING (cal_dt)
    LEFT JOIN (${sale_days}) USING (store_key, prod_key, cal_dt)
    WHERE residual IS NOT NULL
)
SELECT yr_num, wk_num, store_key, prod_key, count(*) AS balanced_days,
       count(*) FILTER (residual < 0) AS loss_days, sum(greatest(-residual, 0))::DOUBLE AS lost_qty,
       sum(greatest(residual, 0))::DOUBLE AS received_qty
FROM balanced
GROUP BY ALL
