WITH RECURSIVE strong AS (
    SELECT prod_a, prod_b FROM (${product_pair_affinity})
    WHERE 20 * pair_receipts >= receipts_a AND 20 * pair_receipts >= receipts_b
), edges AS (
    SELECT prod_a, prod_b FROM strong UNION ALL SELECT prod_b, prod_a FROM strong
), reach AS (
    SELECT prod_key, prod_key AS reached FROM pos_sales WHERE sales_qty > 0 AND prod_key IS NOT NULL
    UNION
    SELECT prod_key, prod_b FROM reach JOIN edges ON prod_a = reached
)
SELECT prod_key, min(reached) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE prod_a = prod_key) AS links
FROM reach
GROUP BY prod_key
