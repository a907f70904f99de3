-- The well-formed CSV records, with their trimmed and their clean fields by name.
SELECT record_no,
       map_from_entries(list((column_name, trimmed))) AS trimmed,
       map_from_entries(list((column_name, clean))) AS clean,
       max(instant) FILTER (column_name = 'scraped_at') AS seen_at,
       max(instant) FILTER (column_name = 'master_built_at') AS built_at
FROM master_fields
GROUP BY record_no
