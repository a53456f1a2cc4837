WITH reported AS (
    SELECT DISTINCT feed, store_key, cal_dt FROM (${listed_feed_rows}) WHERE store_key IS NOT NULL
)
SELECT a.feed, a.store_key, a.cal_dt + 1 AS gap_start, b.cal_dt - 1 AS gap_end,
       (b.cal_dt - a.cal_dt - 1)::INT AS gap_days
FROM reported a
ASOF JOIN reported b ON a.feed = b.feed AND a.store_key = b.store_key AND a.cal_dt < b.cal_dt
WHERE gap_days > 0
