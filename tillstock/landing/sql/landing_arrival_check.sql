WITH nights AS (
    SELECT unnest(generate_series(min(modified_at)::DATE, max(modified_at)::DATE, INTERVAL 1 DAY))
               AS night
    FROM landing_objects
), due AS (
    SELECT night, unnest(['calendar', 'inventory', 'product', 'sales', 'store'])
                      || strftime(night, '_%Y%m%d.csv') AS name
    FROM nights
)
SELECT night::DATE AS check_dt, count(object_key)::INT AS files_arrived,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (object_key IS NULL), '')
           AS missing_files,
       count(object_key) = 5 AS ready
FROM due LEFT JOIN landing_objects ON object_key = name AND modified_at <= night + INTERVAL 3 HOUR
GROUP BY ALL
