-- Every column but master_built_at, which is the time of the run.
WITH flagged AS (
    SELECT *, list_has_any([lower(coalesce(category_primary, 'null')), lower(coalesce(domain_l1, 'null'))],
                           ['non', 'none', 'na', 'n/a', 'null', 'nan', '<na>']) AS relabel
    FROM master_cells JOIN roles USING (role_text)
)
SELECT global_key, source_name AS source, job_id, job_url, title, company, company_link, location, country, posted_date,
       num_applicants, work_mode, employment_type, position, type, compensation, commitment, skills,
       if(relabel, category, category_primary) AS category_primary, if(relabel, l1, domain_l1) AS domain_l1,
       if(relabel, l2, domain_l2) AS domain_l2, if(relabel, l3, domain_l3) AS domain_l3,
       if(relabel, certainty, confidence) AS tax_confidence, seen_at AS scraped_at,
       description, industry, it_non_it, designation
FROM flagged
