SELECT COLUMNS(*)::VARCHAR, 20210201 AS run_date FROM fiscal_calendar
