-- Each occurrence of a term is classed by the characters next to it.
WITH texts AS (
    SELECT global_key, lower(coalesce(raw.title, '')) AS title,
           lower(trim(regexp_replace(role_text, '[\t-\r\x85\pZ]+', ' ', 'g'))) AS text
    FROM current_postings
), containing AS (
    SELECT global_key, role_terms.*, string_split(' ' || if(term_list = 'title', title, text) || ' ', term) AS pieces
    FROM texts JOIN role_terms ON contains(if(term_list = 'title', title, text), term)
), occurrences AS (
    SELECT *, (term || pieces[place])[-1] SIMILAR TO '[\pL\pN_]' AS word_before, (pieces[place + 1] || term)[1] SIMILAR TO '[\pL\pN_]' AS word_after
    FROM (SELECT *, unnest(range(1, len(pieces))) AS place FROM containing)
), matches AS (
    SELECT term_id, global_key, bool_and(word_before OR word_after) AS inside
    FROM occurrences
    GROUP BY ALL
    HAVING bool_or((NOT edge_before OR word_before <> (term SIMILAR TO '[\pL\pN_].*'))
                   AND (NOT edge_after OR word_after <> (term SIMILAR TO '.*[\pL\pN_]')))
)
SELECT term_id, term_list, domain_l1, term, count(global_key) AS postings, count(*) FILTER (inside) AS inside_word_only
FROM role_terms LEFT JOIN matches USING (term_id)
GROUP BY ALL
