SELECT feed_id, day, source_name AS source, title, company, country, work_mode, domain_l2
FROM dated_rows
WHERE source_name IN ('alder', 'cedar') AND category_primary = 'IT' AND domain_l1 = 'Backend'
  AND domain_l2 IN ('Python', 'Java', '.NET') AND contains(lower(title), 'engineer')
