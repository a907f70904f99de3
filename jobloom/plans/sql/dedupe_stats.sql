WITH outcomes AS (
    SELECT loaded.portal, loaded.job_url, winner.portal AS winning_portal,
           winner.portal = loaded.portal AND winner.row_no = loaded.row_no AS kept
    FROM stored_rows AS loaded JOIN stored_winners AS winner USING (global_key)
)
SELECT name AS portal, count(kept) AS rows_loaded, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_removed, count(*) FILTER (winning_portal <> portal) AS lost_to_other_portal,
       count(kept) FILTER (job_url IS NULL) AS rows_without_url
FROM (VALUES ('alder'), ('birch'), ('cedar'), ('all')) AS names(name) LEFT JOIN outcomes ON name IN (portal, 'all')
GROUP BY name
