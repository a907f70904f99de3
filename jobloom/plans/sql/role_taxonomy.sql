SELECT feed_id, it_hits, score, category AS category_primary, l1 AS domain_l1, l2 AS domain_l2, l3 AS domain_l3,
       certainty AS tax_confidence
FROM feed_rows JOIN roles USING (role_text)
