-- The classification of every text that some job classifies. In the lower-case texts, E marks a word edge.
WITH texts AS (
    SELECT role_text, lower(trim(regexp_replace(role_text, '[\t-\r\x85\pZ]+', ' ', 'g'))) AS text,
           regexp_replace(text, '[\pL\pN_]+', 'E\0E', 'g') AS marked_text
    FROM (SELECT role_text FROM feed_rows UNION SELECT role_text FROM backfill_rows UNION SELECT role_text FROM master_cells)
), terms AS (
    SELECT *, min(term_id) OVER (PARTITION BY term_list, domain_l1) AS precedence,
           if(edge_before, 'E', '') || trim(regexp_replace(term, '[\pL\pN_]+', 'E\0E', 'g'), 'E')
           || if(edge_after, 'E', '') AS marked_term
    FROM role_terms
), hits AS (
    SELECT * FROM texts JOIN terms ON contains(marked_text, marked_term)
), categories AS (
    SELECT role_text, texts.text, coalesce(sum(weight) FILTER (term_list = 'signal'), 0)::BIGINT AS it_hits,
           if(it_hits >= 2, 'IT', 'Non-IT') AS category
    FROM texts LEFT JOIN hits USING (role_text)
    GROUP BY role_text, texts.text
), best AS (
    SELECT role_text, term_list AS category, domain_l1, sum(weight)::BIGINT AS score
    FROM hits
    GROUP BY role_text, term_list, domain_l1, precedence
    HAVING score > 0
    QUALIFY row_number() OVER (PARTITION BY role_text, term_list ORDER BY score DESC, precedence) = 1
), first_level AS (
    SELECT role_text, text, it_hits, category, coalesce(score, 0) AS score, coalesce(domain_l1, category || '-Other') AS l1
    FROM categories LEFT JOIN best USING (role_text, category)
), fitting AS (
    SELECT role_text, rule_id, tier, parent_l2, label
    FROM first_level JOIN role_rules ON domain_l1 = l1
    WHERE len(any_terms) = 0 OR len(list_filter(any_terms, lambda term: contains(text, term))) > 0
), second_level AS (
    SELECT *, (SELECT arg_min(label, rule_id) FROM fitting WHERE role_text = first_level.role_text AND tier = 2) AS l2
    FROM first_level
)
SELECT *,
       (SELECT arg_min(label, rule_id) FROM fitting
        WHERE role_text = second_level.role_text AND tier = 3 AND (parent_l2 IS NULL OR parent_l2 = l2)) AS l3,
       least(1, CASE WHEN category = 'IT' THEN 0.35 + 0.08 * it_hits + 0.05 * score
                     WHEN l1 = 'Non-IT-Other' THEN 0.35
                     ELSE 0.30 + 0.12 * score END)::DOUBLE AS certainty
FROM second_level
