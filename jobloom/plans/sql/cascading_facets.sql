WITH filtered AS (
    SELECT * FROM dated_rows WHERE source_name IN ('alder', 'cedar')
), offered AS (
    SELECT 1 AS tier, domain_l1 AS value, domain_l1 = 'Backend' AS selected FROM filtered
    UNION SELECT 2, domain_l2, domain_l2 IN ('Python', 'Java', 'Audit') FROM filtered WHERE domain_l1 = 'Backend'
    UNION SELECT 3, domain_l3, domain_l3 IN ('Django', 'Nuxt') FROM filtered
          WHERE domain_l1 = 'Backend' AND domain_l2 IN ('Python', 'Java', 'Audit')
)
SELECT tier, value, row_number() OVER (PARTITION BY tier ORDER BY lower(value), value) AS option_no, selected
FROM offered
WHERE value IS NOT NULL
