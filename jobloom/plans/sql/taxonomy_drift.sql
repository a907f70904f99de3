SELECT coalesce(domain_l1, 'Unknown') AS stored_domain, l1 AS rule_domain, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY stored_domain) AS share, avg(certainty) AS mean_confidence
FROM current_postings JOIN roles USING (role_text)
GROUP BY stored_domain, rule_domain
