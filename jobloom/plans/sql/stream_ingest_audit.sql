WITH flagged AS (
    SELECT *, feed_id = min(feed_id) OVER same_key AND count(row_no) OVER same_key = 0 AS is_new
    FROM clean_rows
    WHERE portal IN ('alder', 'birch', 'cedar')
    WINDOW same_key AS (PARTITION BY portal, portal_key)
)
SELECT portal, cycle_id, count(*) AS rows_in, count(*) - count(portal_key) AS rows_rejected, count(portal_key) AS rows_saved,
       count(DISTINCT portal_key) FILTER (is_new) AS new_keys,
       sum(new_keys) OVER (PARTITION BY portal ORDER BY cycle_id)::BIGINT AS new_keys_total
FROM flagged
WHERE feed_id IS NOT NULL
GROUP BY portal, cycle_id
