SELECT DISTINCT feed_id, cycle_id, portal, landed_at AT TIME ZONE 'UTC' AS landed_at,
       regexp_replace(
           COLUMNS(['job_id', 'title', 'company', 'company_link', 'location', 'country', 'posted_date', 'num_applicants',
                    'work_mode', 'employment_type', 'position', 'type', 'compensation', 'commitment', 'skills',
                    'category_primary', 'domain_l1', 'domain_l2', 'domain_l3']), '[\t-\r\x85\pZ]+', ' ', 'g'),
       confidence AS tax_confidence,
       regexp_replace(job_url, '[\t-\r\x85\pZ]+', ' ', 'g') AS job_url,
       source_name AS source, seen_at AS scraped_at,
       regexp_replace(COLUMNS(['description', 'industry']), '[\t-\r\x85\pZ]+', ' ', 'g'),
       day
FROM feed_rows
