SELECT portal, row_no,
       if(missing[1], category, raw.category_primary) AS category_primary,
       if(missing[2], l1, raw.domain_l1) AS domain_l1,
       if(missing[3], coalesce(l2, 'Other'), raw.domain_l2) AS domain_l2,
       if(missing[4], coalesce(l3, 'Other'), raw.domain_l3) AS domain_l3,
       if(missing[5], certainty, confidence) AS tax_confidence,
       updated
FROM backfill_rows JOIN roles USING (role_text)
