WITH weeks AS (
    SELECT *, row_number() OVER (ORDER BY yr_num, wk_num) AS week_no
    FROM (SELECT DISTINCT yr_num, wk_num FROM fiscal_calendar)
), sold AS (
    SELECT store_key, prod_key, week_no, sum(coalesce(sales_qty, 0))::DOUBLE AS q,
           sum(coalesce(sales_amt, 0)) AS a,
           sum(coalesce(sales_cost, 0) + coalesce(ship_cost, 0)) AS c
    FROM (${sales_with_weeks}) JOIN weeks USING (yr_num, wk_num)
    WHERE store_key IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT coalesce(n.store_key, p.store_key) AS store_key,
           coalesce(n.week_no, p.week_no + 1) AS week_no,
           n.q AS q1, coalesce(n.a, 0) AS a1, coalesce(n.c, 0) AS c1,
           p.q AS q0, coalesce(p.a, 0) AS a0, coalesce(p.c, 0) AS c0,
           coalesce(q1 > 0 AND q0 > 0, false) AS stayed
    FROM sold n
    FULL JOIN sold p
      ON n.store_key = p.store_key AND n.week_no = p.week_no + 1
     AND n.prod_key IS NOT DISTINCT FROM p.prod_key
), effects AS (
    SELECT store_key, week_no, sum(a0 - c0)::DOUBLE AS prev_profit, sum(a1 - c1)::DOUBLE AS profit,
           sum((q1 - q0) * (a0 - c0) / q0) FILTER (stayed) AS by_volume,
           sum(q1 * (a1 / q1 - a0 / q0)) FILTER (stayed) AS by_price,
           sum(q1 * (c0 / q0 - c1 / q1)) FILTER (stayed) AS by_cost,
           sum((a1 - c1) - (a0 - c0)) FILTER (NOT stayed)::DOUBLE AS by_range
    FROM compared
    GROUP BY ALL
    HAVING count(q0) > 0 AND count(q1) > 0
)
SELECT store_key, yr_num, wk_num, prev_profit, profit,
       if(abs(by_volume) >= 0.0001, by_volume, 0) AS volume_effect,
       if(abs(by_price) >= 0.0001, by_price, 0) AS price_effect,
       if(abs(by_cost) >= 0.0001, by_cost, 0) AS cost_effect,
       coalesce(by_range, 0) AS range_effect
FROM effects JOIN weeks USING (week_no)
