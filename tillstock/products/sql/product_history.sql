WITH nights AS (
    SELECT snapshot_dt, row_number() OVER (ORDER BY snapshot_dt) AS n
    FROM (SELECT DISTINCT snapshot_dt FROM product_snapshots)
), runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY prod_key, prod_name, category_name, list_price, status_name ORDER BY n
    ) AS run
    FROM (SELECT DISTINCT * FROM product_snapshots) JOIN nights USING (snapshot_dt)
), versions AS (
    SELECT * EXCLUDE (snapshot_dt, n), min(snapshot_dt) AS valid_from, max(n) AS last_night
    FROM runs
    GROUP BY ALL
)
SELECT prod_key, (row_number() OVER (PARTITION BY prod_key ORDER BY valid_from))::INT AS version_no,
       valid_from, snapshot_dt AS valid_to, prod_name, category_name,
       list_price::DOUBLE AS list_price, status_name
FROM versions LEFT JOIN nights ON n = last_night + 1
