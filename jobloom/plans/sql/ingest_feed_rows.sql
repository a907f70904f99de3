WITH merged AS (
    SELECT portal, portal_key, seen_at, inserted,
           map_from_entries(list((column_name, if(
               portal = 'cedar' OR column_name IN ('category_primary', 'domain_l1', 'domain_l2', 'domain_l3', 'tax_confidence'),
               first_present, of_first_row)))) AS cell
    FROM upsert_cells
    GROUP BY ALL
)
SELECT portal, portal_key, cell.job_id, cell.title, cell.company, cell.company_link, cell.location, cell.country,
       cell.posted_date, cell.num_applicants, cell.work_mode, cell.employment_type, cell.position, cell.type,
       cell.compensation, cell.commitment, cell.skills, cell.category_primary, cell.domain_l1, cell.domain_l2,
       cell.domain_l3, cell.tax_confidence::DOUBLE AS tax_confidence, cell.job_url, cell.source, seen_at AS scraped_at,
       inserted
FROM merged
