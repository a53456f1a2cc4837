WITH days AS (${stock_days}),
sold_out AS (
    SELECT d.*, yesterday.flag AS flag_before, tomorrow.flag AS flag_after
    FROM days d
    LEFT JOIN days yesterday ON yesterday.store_key = d.store_key
         AND yesterday.prod_key = d.prod_key AND yesterday.cal_dt = d.cal_dt - 1
    LEFT JOIN days tomorrow ON tomorrow.store_key = d.store_key
         AND tomorrow.prod_key = d.prod_key AND tomorrow.cal_dt = d.cal_dt + 1
    WHERE d.flag = 1
)
SELECT a.store_key, a.prod_key, a.cal_dt AS start_dt, z.cal_dt AS end_dt,
       (z.cal_dt - a.cal_dt + 1)::INT AS spell_days, coalesce(z.flag_after = 0, FALSE) AS restocked
FROM (FROM sold_out WHERE flag_before IS DISTINCT FROM 1) a
ASOF JOIN (FROM sold_out WHERE flag_after IS DISTINCT FROM 1) z
  ON a.store_key = z.store_key AND a.prod_key = z.prod_key AND a.cal_dt <= z.cal_dt
