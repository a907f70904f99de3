SELECT global_key, feed_id, job_id, title, company, company_link, location, country, posted_date, num_applicants,
       work_mode, employment_type, position, type, compensation, commitment, skills, category_primary, domain_l1,
       domain_l2, domain_l3, confidence AS tax_confidence, job_url, source_name AS source, seen_at AS scraped_at, sightings
FROM current_postings
JOIN (SELECT global_key, count(DISTINCT feed_id) AS sightings FROM feed_rows GROUP BY ALL) USING (global_key)
