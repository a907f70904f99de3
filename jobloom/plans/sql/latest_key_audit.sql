SELECT portal, row_number() OVER (PARTITION BY portal ORDER BY feed_id) AS line_no, cycle_id, portal_key
FROM (
    SELECT DISTINCT portal, cycle_id, feed_id, portal_key FROM feed_rows
    QUALIFY cycle_id = max(cycle_id) OVER (PARTITION BY portal)
)
WHERE portal_key IS NOT NULL
