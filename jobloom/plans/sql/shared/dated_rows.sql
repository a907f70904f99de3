SELECT * FROM feed_rows WHERE seen_at IS NOT NULL
