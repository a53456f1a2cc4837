WITH counts AS (
    SELECT * FROM (${stock_days}) SEMI JOIN fiscal_calendar USING (cal_dt) WHERE on_hand IS NOT NULL
), spans AS (
    SELECT store_key, prod_key, min(cal_dt) AS first_dt, max(cal_dt) AS last_dt FROM counts
    GROUP BY ALL
), dates AS (
    SELECT store_key, prod_key, cal_dt
    FROM spans JOIN fiscal_calendar ON cal_dt BETWEEN first_dt AND last_dt
)
SELECT d.*, on_hand::DOUBLE AS inventory_on_hand_qty, c.cal_dt AS counted_dt,
       c.cal_dt < d.cal_dt AS is_filled
FROM dates d
ASOF JOIN counts c ON c.store_key = d.store_key AND c.prod_key = d.prod_key AND c.cal_dt <= d.cal_dt
