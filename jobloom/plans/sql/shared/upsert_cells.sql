-- For each portal key and posting column, the candidates for the upserted value.
WITH sequenced AS (
    SELECT portal, portal_key, row_no IS NULL AS from_feed, seen_at, raw, trimmed, confidence,
           row_number() OVER (PARTITION BY portal, portal_key ORDER BY row_no NULLS LAST, feed_id) AS turn
    FROM clean_rows
    WHERE portal IN ('alder', 'birch', 'cedar') AND portal_key IS NOT NULL
), cells AS (
    SELECT *,
           CASE WHEN column_name = if(portal = 'cedar', 'job_id', 'job_url') THEN portal_key
                WHEN column_name = 'tax_confidence' THEN confidence::VARCHAR
                WHEN (to_json(trimmed) ->> column_name)
                     NOT IN ('', 'Non', 'non', 'N/A', 'na', 'NA', '-', '—', 'None', 'NONE', 'nan', '<NA>')
                THEN to_json(raw) ->> column_name
           END AS value
    FROM (SELECT *, unnest(['job_id', 'title', 'company', 'company_link', 'location', 'country', 'posted_date',
                            'num_applicants', 'work_mode', 'employment_type', 'position', 'type', 'compensation',
                            'commitment', 'skills', 'category_primary', 'domain_l1', 'domain_l2', 'domain_l3',
                            'tax_confidence', 'job_url', 'source']) AS column_name
          FROM sequenced)
)
SELECT portal, portal_key, column_name,
       max(seen_at) AS seen_at,
       bool_and(from_feed) AS inserted,
       max(value) FILTER (turn = 1) AS of_first_row,
       first(value ORDER BY turn) FILTER (value IS NOT NULL) AS first_present,
       last(value ORDER BY turn) FILTER (value IS NOT NULL) AS last_present,
       first(from_feed ORDER BY turn) FILTER (value IS NOT NULL) AS first_is_from_feed
FROM cells
GROUP BY ALL
