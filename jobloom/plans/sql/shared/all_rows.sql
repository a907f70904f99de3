-- Feed rows and stored rows side by side, every cell raw. Only stored rows have a row_no.
SELECT * FROM posting_feed
UNION ALL BY NAME SELECT 'alder' AS portal, * REPLACE (tax_confidence::VARCHAR AS tax_confidence) FROM stored_alder
UNION ALL BY NAME SELECT 'birch' AS portal, * FROM stored_birch
UNION ALL BY NAME SELECT 'cedar' AS portal, * FROM stored_cedar
