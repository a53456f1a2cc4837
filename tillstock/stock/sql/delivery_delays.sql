-- The days of one order are those that wait for the same day without an order.
WITH days AS (${stock_days}),
orders AS (
    SELECT o.store_key, o.prod_key, min(o.cal_dt) AS ordered_dt,
           max(o.on_order)::DOUBLE AS ordered_qty,
           any_value(o.next_delivery_dt ORDER BY o.cal_dt) AS promised_dt,
           count(DISTINCT o.next_delivery_dt)::INT AS promises, a.cal_dt AS arrived_dt
    FROM (FROM days WHERE on_order > 0) o
    ASOF LEFT JOIN (FROM days WHERE on_order <= 0) a
      ON a.store_key = o.store_key AND a.prod_key = o.prod_key AND a.cal_dt > o.cal_dt
    GROUP BY ALL
)
SELECT *, (arrived_dt - promised_dt)::INT AS days_late FROM orders
