-- uses: post_times
SELECT entry_id, post_id, cashtag, instant AS created_at, instant::DATE AS post_day, author,
       title, retweet_count, sentiment
FROM post_archive LEFT JOIN post_times ON time_text = post_archive.created_at
