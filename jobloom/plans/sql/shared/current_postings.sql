SELECT * FROM feed_rows
QUALIFY row_number() OVER (PARTITION BY global_key ORDER BY seen_at DESC NULLS LAST, feed_id DESC) = 1
