SELECT * FROM clean_rows WHERE row_no IS NOT NULL
