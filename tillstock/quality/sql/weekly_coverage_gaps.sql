WITH days AS (${stock_days}),
sold AS (
    SELECT yr_num, wk_num, s.store_key, s.prod_key, count(*) AS lines,
           count(*) - count(d.cal_dt) AS unmatched
    FROM (${sales_with_weeks}) s
    LEFT JOIN days d
      ON d.store_key = s.store_key AND d.prod_key = s.prod_key AND d.cal_dt = s.trans_dt
    WHERE yr_num IS NOT NULL AND s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
    GROUP BY ALL
), stocked AS (
    SELECT yr_num, wk_num, store_key, prod_key, count(*) AS dates
    FROM days JOIN fiscal_calendar USING (cal_dt)
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, prod_key,
       CASE WHEN lines IS NULL THEN 'no_sales' WHEN dates IS NULL THEN 'no_stock'
            WHEN dates < 7 THEN 'partial_week' END AS gap_kind,
       coalesce(lines, 0) AS line_count, coalesce(dates, 0) AS stock_dates,
       coalesce(unmatched, 0) AS unmatched_lines
FROM sold FULL JOIN stocked USING (yr_num, wk_num, store_key, prod_key)
WHERE gap_kind IS NOT NULL
