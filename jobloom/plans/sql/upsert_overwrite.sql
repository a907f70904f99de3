WITH merged AS (
    SELECT portal_key, seen_at, inserted, map_from_entries(list((column_name, last_present))) AS latest,
           map_from_entries(list((column_name, of_first_row))) AS original
    FROM upsert_cells
    WHERE portal = 'cedar'
    GROUP BY ALL
)
SELECT portal_key AS job_id, latest.title, latest.posted_date, latest.num_applicants, latest.work_mode,
       latest.compensation, original.company, original.location, original.skills, seen_at AS scraped_at, inserted
FROM merged
