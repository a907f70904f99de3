WITH cells AS (
    SELECT global_key, feed_id, column_name, regexp_replace(cell, '[\t-\r\x85\pZ]+', ' ', 'g') AS value
    FROM (SELECT DISTINCT global_key, feed_id, title, company, location, work_mode, compensation FROM feed_rows)
    UNPIVOT (cell FOR column_name IN (title, company, location, work_mode, compensation))
)
SELECT global_key, column_name, count(DISTINCT lower(value)) AS versions,
       count(*) FILTER (lower(value) <> lower(previous)) AS changes,
       arg_min(value, feed_id) AS first_seen_value, arg_max(value, feed_id) AS last_seen_value
FROM (SELECT *, lag(value) OVER (PARTITION BY global_key, column_name ORDER BY feed_id) AS previous FROM cells)
GROUP BY ALL
HAVING versions > 1
