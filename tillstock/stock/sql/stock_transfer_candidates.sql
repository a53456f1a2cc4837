WITH days AS (SELECT * FROM (${stock_days}) JOIN stores USING (store_key))
SELECT cal_dt, need.store_key, prod_key, region_name, count(*) AS donors,
       first(donor.store_key ORDER BY donor.on_hand DESC, donor.store_key) AS donor_store_key,
       max(donor.on_hand)::DOUBLE AS donor_on_hand_qty
FROM days need JOIN days donor USING (cal_dt, prod_key, region_name)
WHERE need.flag = 1 AND donor.flag = 0 AND donor.on_hand > 0
GROUP BY ALL
