WITH disclosed AS (
    SELECT DISTINCT feed_id,
           CASE WHEN NOT regexp_matches(lower(compensation), 'not disclosed|based on experience|negotiable')
                THEN lower(compensation) END AS pay
    FROM posting_feed
), numbers AS (
    SELECT *,
           regexp_extract_all(translate(pay, '०१२३४५६७८९', '0123456789'), '[0-9][0-9,]*')
               .list_transform(lambda run: replace(run, ',', ''))
               .list_filter(lambda digits: length(digits) <= 18)::BIGINT[] AS amounts
    FROM disclosed
)
SELECT feed_id, list_min(amounts) AS salary_min, list_max(amounts) AS salary_max,
       CASE WHEN regexp_matches(pay, 'npr|rs|रु') THEN 'NPR' END AS currency,
       CASE WHEN contains(pay, 'month') THEN 'month'
            WHEN regexp_matches(pay, 'year|annum') THEN 'year'
            WHEN contains(pay, 'day') THEN 'day' END AS period
FROM numbers
