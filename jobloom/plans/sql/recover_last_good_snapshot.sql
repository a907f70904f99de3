WITH versions AS (
    SELECT 'after_stop' AS stage, 2 AS version, * FROM feed_rows WHERE landed_at < TIMESTAMPTZ '2026-02-01 00:00:00Z'
    UNION ALL SELECT 'after_restart', 3, * FROM feed_rows
)
SELECT stage, portal, version, count(*) AS postings, max(seen_at) AS newest_time
FROM (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY version, global_key ORDER BY seen_at DESC NULLS LAST, feed_id DESC) = 1
)
GROUP BY ALL
