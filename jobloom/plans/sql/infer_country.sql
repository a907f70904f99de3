SELECT feed_id, matched_place, inferred_country, coalesce(country, inferred_country) AS country
FROM feed_rows JOIN countries USING (feed_id)
