-- uses: load_post_archive
SELECT post_id, cashtag, entry_id, count(*) OVER copies AS n_entries, created_at, post_day, author,
       title, retweet_count, sentiment, latitude, longitude, hashtags
FROM load_post_archive
JOIN (SELECT entry_id, latitude, longitude, hashtags FROM post_archive) USING (entry_id)
WINDOW copies AS (PARTITION BY post_id, cashtag)
QUALIFY entry_id = max(entry_id) OVER copies
