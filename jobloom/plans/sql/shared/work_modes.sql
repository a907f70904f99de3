SELECT DISTINCT feed_id,
       CASE WHEN contains(text, 'hybrid') THEN 'Hybrid'
            WHEN regexp_matches(text, 'remote|work from home|wfh') THEN 'Remote'
            WHEN regexp_matches(text, 'on[- ]?site') THEN 'On-site' END AS inferred_mode
FROM (SELECT feed_id, lower(concat(title, ' ', description, ' ', location)) AS text FROM posting_feed)
