SELECT feed_id, min_years, max_years FROM posting_feed JOIN experiences USING (feed_id)
