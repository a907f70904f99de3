SELECT record_no,
       CASE WHEN split_part(record, ',', 1) IN ('global_key', '"global_key"') THEN 'header'
            WHEN clean IS NULL THEN 'malformed' WHEN seen_at IS NULL THEN 'undated' ELSE 'ok' END AS status,
       clean.global_key, clean.source, clean.job_id, clean.job_url, clean.title, clean.company, clean.company_link,
       clean.location, clean.country, clean.posted_date, clean.num_applicants, clean.work_mode, clean.employment_type,
       clean.position, clean.type, clean.compensation, clean.commitment, clean.skills, clean.category_primary,
       clean.domain_l1, clean.domain_l2, clean.domain_l3,
       CASE WHEN isfinite(try_cast(clean.tax_confidence AS DOUBLE)) THEN clean.tax_confidence::DOUBLE END AS tax_confidence,
       seen_at AS scraped_at, built_at AS master_built_at, seen_at::DATE AS day
FROM master_records LEFT JOIN master_rows USING (record_no)
