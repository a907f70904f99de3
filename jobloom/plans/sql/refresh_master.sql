WITH compared AS (
    SELECT global_key, stored, fed, stored.seen_at AS previous_scraped_at,
           CASE WHEN stored.row_no IS NULL THEN 'added'
                WHEN fed.feed_id IS NULL THEN 'untouched'
                WHEN fed.seen_at > stored.seen_at OR (fed.seen_at IS NOT NULL AND stored.seen_at IS NULL) THEN 'replaced'
                ELSE 'kept' END AS action
    FROM stored_winners AS stored FULL JOIN current_postings AS fed USING (global_key)
)
SELECT global_key, action, winner.title, winner.company, winner.location, winner.compensation,
       winner.seen_at AS scraped_at, previous_scraped_at
FROM (SELECT *, if(action IN ('added', 'replaced'), fed, stored) AS winner FROM compared)
