WITH days AS (
    SELECT *, coalesce(units, 0)::DOUBLE AS sold,
           count(*) FILTER (flag = 1) OVER (PARTITION BY store_key, category_name, cal_dt) AS gaps
    FROM (${stock_days})
    JOIN products USING (prod_key)
    LEFT JOIN (${sale_days}) USING (store_key, prod_key, cal_dt)
    WHERE category_name IS NOT NULL AND store_key IS NOT NULL AND cal_dt IS NOT NULL
), centred AS (
    SELECT *, gaps - avg(gaps) OVER comparable AS x, sold - avg(sold) OVER comparable AS y
    FROM days
    WHERE flag = 0
    WINDOW comparable AS (PARTITION BY store_key, prod_key, isodow(cal_dt), promotion)
)
SELECT prod_key, category_name, count(*) AS stocked_days, count(*) FILTER (gaps > 0) AS gap_days,
       sum(x * y) / sum(x * x) AS units_per_gap,
       if(sum(y * y) >= 1e-6, sum(x * y) / sqrt(sum(x * x) * sum(y * y)), NULL) AS correlation
FROM centred
GROUP BY prod_key, category_name
HAVING sum(x * x) >= 1e-6
