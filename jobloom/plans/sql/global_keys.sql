SELECT feed_id, source_name AS source, global_key,
       CASE WHEN job_url IS NOT NULL THEN 'url' WHEN job_id IS NOT NULL THEN 'id' ELSE 'text' END AS key_kind
FROM feed_rows
