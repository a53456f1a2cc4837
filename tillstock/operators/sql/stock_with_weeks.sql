-- Stock rows with their calendar columns, null for unlisted dates.
SELECT * FROM store_inventory LEFT JOIN fiscal_calendar USING (cal_dt)
