-- The typed rows of the inventory files, with exact measures.
SELECT piece_id, line_no, file_name,
       max(dated) FILTER (name = 'cal_dt') AS cal_dt,
       max(content) FILTER (name = 'store_key') AS store_key,
       max(content) FILTER (name = 'prod_key') AS prod_key,
       max(measure) FILTER (name = 'inventory_on_hand_qty') AS inventory_on_hand_qty,
       max(measure) FILTER (name = 'inventory_on_order_qty') AS inventory_on_order_qty,
       max(whole) FILTER (name = 'out_of_stock_flg') AS out_of_stock_flg,
       max(measure) FILTER (name = 'waste_qty') AS waste_qty,
       max(whole) FILTER (name = 'promotion_flg') AS promotion_flg,
       max(dated) FILTER (name = 'next_delivery_dt') AS next_delivery_dt
FROM landing_lines LEFT JOIN (${landed_values}) USING (file_name, piece_id, line_no)
WHERE starts_with(file_name, 'inventory_') AND line_no > 1 AND line_text <> ''
GROUP BY ALL
