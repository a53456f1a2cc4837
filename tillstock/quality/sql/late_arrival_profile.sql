SELECT feed, store_key, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
       max(delay) AS max_delay_days
FROM (SELECT *, (loaded_at::DATE - cal_dt)::INT AS delay FROM (${listed_feed_rows}))
GROUP BY ALL
