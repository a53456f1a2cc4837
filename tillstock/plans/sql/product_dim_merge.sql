WITH seen AS (
    SELECT prod_key, min(snapshot_dt) AS first_seen_dt, max(snapshot_dt) AS last_seen_dt
    FROM product_snapshots
    GROUP BY ALL
)
SELECT DISTINCT prod_key, prod_name, category_name, list_price::DOUBLE AS list_price, status_name,
       first_seen_dt, last_seen_dt,
       (SELECT min(n.snapshot_dt) FROM product_snapshots n WHERE n.snapshot_dt > last_seen_dt)
           AS deleted_dt
FROM seen JOIN product_snapshots USING (prod_key)
WHERE snapshot_dt = last_seen_dt
