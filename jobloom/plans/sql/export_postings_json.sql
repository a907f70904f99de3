SELECT global_key, portal, title, company, location, description,
       list_filter(regexp_split_to_array(coalesce(skills, ''), '[\t-\r\x85\pZ]*,[\t-\r\x85\pZ]*'), lambda skill: skill <> '') AS skills,
       seen_at AS scraped_at
FROM current_postings
