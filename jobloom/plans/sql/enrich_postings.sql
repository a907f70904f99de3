SELECT global_key, feed_id, title, company, seen_at AS scraped_at, category AS category_primary, l1 AS domain_l1,
       coalesce(l2, 'Other') AS domain_l2, coalesce(l3, 'Other') AS domain_l3, certainty AS tax_confidence,
       coalesce(work_mode, inferred_mode) AS work_mode, coalesce(country, inferred_country) AS country,
       min_years, max_years, salary_min, salary_max, currency, period
FROM current_postings
JOIN roles USING (role_text)
JOIN work_modes USING (feed_id)
JOIN countries USING (feed_id)
JOIN experiences USING (feed_id)
JOIN salaries USING (feed_id)
