WITH RECURSIVE days AS (
    SELECT store_key, prod_key, flag FROM (${stock_days}) WHERE flag IN (0, 1)
), passes AS (
    SELECT DISTINCT 0 AS pass, store_key, 0::BIGINT AS stock_days, 0::BIGINT AS out_days,
           0::DOUBLE AS expected_out_days, 1::DOUBLE AS store_factor
    FROM days
    UNION ALL
    SELECT pass + 1, store_key, count(*), sum(flag)::BIGINT, sum(rate),
           (sum(flag) + 1) / (sum(rate) + 1)
    FROM (
        SELECT pass, store_key, flag, sum(flag) OVER same / sum(store_factor) OVER same AS rate
        FROM days JOIN passes USING (store_key)
        WHERE pass < 10
        WINDOW same AS (PARTITION BY prod_key)
    )
    GROUP BY pass, store_key
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 10
