WITH RECURSIVE steps AS (
    SELECT prod_key AS origin, replaced_by_key AS successor FROM products
    WHERE replaced_by_key IN (SELECT prod_key FROM products)
), walks AS (
    SELECT prod_key, [prod_key] AS visited FROM products
    UNION ALL
    SELECT prod_key, list_append(visited, successor)
    FROM walks JOIN steps ON origin = visited[-1]
    WHERE NOT list_contains(visited, successor)
), finished AS (
    SELECT * FROM walks WHERE visited[-1] NOT IN (SELECT origin FROM steps)
), members AS (
    SELECT prod_key, coalesce(visited[-1], prod_key) AS final_prod_key,
           (len(visited) - 1)::INT AS hops, visited IS NULL AS in_loop,
           (SELECT coalesce(sum(sales_amt), 0) FROM pos_sales s WHERE s.prod_key = p.prod_key)
               AS amount
    FROM products p LEFT JOIN finished USING (prod_key)
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS own_revenue,
       (sum(amount) OVER (PARTITION BY final_prod_key))::DOUBLE AS line_revenue
FROM members
