SELECT global_key, feed_id, source_name AS source, title, company, location, compensation, seen_at AS scraped_at
FROM current_postings
