-- The typed rows of the sales files, with exact measures.
SELECT piece_id, line_no, file_name,
       max(content) FILTER (name = 'trans_id') AS trans_id,
       max(content) FILTER (name = 'prod_key') AS prod_key,
       max(content) FILTER (name = 'store_key') AS store_key,
       max(dated) FILTER (name = 'trans_dt') AS trans_dt,
       max(whole) FILTER (name = 'trans_time') AS trans_time,
       max(measure) FILTER (name = 'sales_qty') AS sales_qty,
       max(measure) FILTER (name = 'sales_price') AS sales_price,
       max(measure) FILTER (name = 'sales_amt') AS sales_amt,
       max(measure) FILTER (name = 'discount') AS discount,
       max(measure) FILTER (name = 'sales_cost') AS sales_cost,
       max(measure) FILTER (name = 'sales_mgrn') AS sales_mgrn,
       max(measure) FILTER (name = 'ship_cost') AS ship_cost
FROM landing_lines LEFT JOIN (${landed_values}) USING (file_name, piece_id, line_no)
WHERE starts_with(file_name, 'sales_') AND line_no > 1 AND line_text <> ''
GROUP BY ALL
