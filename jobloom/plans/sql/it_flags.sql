-- In the lower-case texts, E marks a word edge.
WITH texts AS (
    SELECT feed_id, 'signal' AS term_list, lower(concat(title, ' ', industry, ' ', description)) AS text FROM posting_feed
    UNION SELECT feed_id, 'title', lower(coalesce(title, '')) FROM posting_feed
), hits AS (
    SELECT feed_id, bool_or(term_list = 'signal') AS any_signal, sum(weight) FILTER (term_list = 'signal') AS weight,
           bool_or(term_list = 'title') AS any_title_word
    FROM (SELECT *, regexp_replace(text, '[\pL\pN_]+', 'E\0E', 'g') AS marked_text FROM texts)
    JOIN role_terms USING (term_list)
    WHERE contains(
        marked_text,
        if(edge_before, 'E', '') || trim(regexp_replace(term, '[\pL\pN_]+', 'E\0E', 'g'), 'E') || if(edge_after, 'E', ''))
    GROUP BY feed_id
)
SELECT feed_id, if(any_signal, 'IT', 'Non-IT') AS by_keyword, if(weight >= 2, 'IT', 'Non-IT') AS by_weight,
       if(any_title_word OR regexp_matches(lower(industry), 'information technology|it jobs'), 'IT', 'Non-IT') AS by_title,
       by_keyword = by_weight AND by_keyword = by_title AS agree
FROM posting_feed LEFT JOIN hits USING (feed_id)
