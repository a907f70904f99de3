-- Stored rows with their missing taxonomy cells, and the text that a backfill classifies.
SELECT portal, row_no, raw, trimmed, confidence,
       list_transform(
           [trimmed.category_primary, trimmed.domain_l1, trimmed.domain_l2, trimmed.domain_l3, trimmed.tax_confidence],
           lambda cell: coalesce(lower(cell), '') IN ('', 'non', 'none', 'na', 'n/a', '-', '—', '<na>', 'nan')
       ) AS missing,
       list_contains(missing, true) AS updated,
       concat_ws(' ', raw.title, raw.skills, raw.position, raw.employment_type,
                 if(trimmed.industry <> '', raw.industry, raw.category_primary),
                 if(trimmed.description <> '', raw.description, raw.skills)) AS role_text
FROM stored_rows
