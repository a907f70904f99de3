SELECT portal, row_no, global_key, job_id, title, company, company_link, location, country, posted_date, num_applicants,
       work_mode, employment_type, position, type, compensation, commitment, skills,
       if(portal = 'cedar', it_non_it, category_primary) AS category_primary, domain_l1, domain_l2, domain_l3,
       confidence AS tax_confidence, job_url, source_name AS source, seen_at AS scraped_at
FROM stored_rows
