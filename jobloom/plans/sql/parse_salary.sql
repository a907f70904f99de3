SELECT feed_id, salary_min, salary_max, currency, period FROM posting_feed JOIN salaries USING (feed_id)
