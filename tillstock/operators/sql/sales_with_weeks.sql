-- Sale lines with their calendar columns, null for unlisted dates.
SELECT s.*, c.* EXCLUDE (cal_dt)
FROM pos_sales s LEFT JOIN fiscal_calendar c ON s.trans_dt = c.cal_dt
