-- The night is put in front of the store key, so that the plain fact keeps nights apart.
WITH nights AS (
    SELECT file_name[-12:-5] AS night FROM landing_lines
    WHERE regexp_full_match(file_name, '(sales|inventory)_[0-9]{8}\.csv')
    GROUP BY ALL HAVING count(DISTINCT file_name) = 2
), pos_sales AS (
    SELECT s.* REPLACE (night || store_key AS store_key), night
    FROM (${landed_sales}) s JOIN nights ON file_name = 'sales_' || night || '.csv'
), store_inventory AS (
    SELECT i.* REPLACE (night || store_key AS store_key)
    FROM (${landed_inventory}) i JOIN nights ON file_name = 'inventory_' || night || '.csv'
), night_sales AS (
    SELECT * REPLACE (coalesce(store_key, night) AS store_key) FROM pos_sales
), facts AS (
    WITH pos_sales AS (SELECT * FROM night_sales) SELECT * FROM (${weekly_fact})
)
SELECT store_key[:8]::INT AS run_date, * REPLACE (nullif(store_key[9:], '') AS store_key)
FROM facts
