SELECT portal, portal_key,
       CASE WHEN count(row_no) = 0 THEN 'new' WHEN count(feed_id) = 0 THEN 'stored_only' ELSE 'common' END AS status,
       count(row_no) AS stored_rows, count(feed_id) AS feed_rows
FROM clean_rows
WHERE portal IN ('alder', 'birch', 'cedar') AND portal_key IS NOT NULL
GROUP BY portal, portal_key
