SELECT day, source_name AS source, count(DISTINCT feed_id) AS sightings, count(DISTINCT global_key) AS postings
FROM dated_rows
GROUP BY day, source_name
