WITH schedule AS (
    SELECT yr_num, wk_num, max(cal_dt) + INTERVAL 27 HOUR AS published_at
    FROM fiscal_calendar
    GROUP BY ALL
), lines AS (
    SELECT *, loaded_at > published_at AS late
    FROM (${sales_with_weeks}) JOIN schedule USING (yr_num, wk_num)
)
SELECT yr_num, wk_num, store_key, prod_key, if(bool_and(late), 'added', 'revised') AS change_kind,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales_qty) FILTER (NOT late), 0)::DOUBLE AS first_qty,
       coalesce(sum(sales_amt) FILTER (NOT late), 0)::DOUBLE AS first_amt,
       coalesce(sum(sales_qty), 0)::DOUBLE AS final_qty,
       coalesce(sum(sales_amt), 0)::DOUBLE AS final_amt, max(loaded_at)::DATE AS settled_dt
FROM lines
GROUP BY ALL
HAVING bool_or(late)
