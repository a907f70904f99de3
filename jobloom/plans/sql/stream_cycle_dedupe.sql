SELECT cycle_id, portal, portal_key, feed_id, raw.title, seen_at AS scraped_at
FROM feed_rows
WHERE portal_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cycle_id, portal, portal_key ORDER BY feed_id) = 1
