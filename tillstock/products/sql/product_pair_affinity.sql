WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY prod_key) AS receipts
    FROM (SELECT DISTINCT trans_id, prod_key FROM pos_sales WHERE sales_qty > 0)
    WHERE prod_key IS NOT NULL
), pairs AS (
    SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS pair_receipts,
           a.receipts AS receipts_a, b.receipts AS receipts_b
    FROM bought a JOIN bought b USING (trans_id)
    WHERE a.prod_key < b.prod_key
    GROUP BY ALL
)
SELECT *, pair_receipts / receipts_a AS confidence_ab, pair_receipts / receipts_b AS confidence_ba,
       pair_receipts * (SELECT count(DISTINCT trans_id) FROM bought) / (receipts_a * receipts_b)
           AS lift
FROM pairs
WHERE pair_receipts >= 5
