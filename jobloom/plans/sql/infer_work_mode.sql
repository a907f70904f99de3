SELECT feed_id, inferred_mode, coalesce(work_mode, inferred_mode) AS work_mode
FROM feed_rows JOIN work_modes USING (feed_id)
