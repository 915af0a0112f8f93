-- uses: compact_post_archive
SELECT cashtag, post_day,
       (row_number() OVER (PARTITION BY cashtag, post_day
                           ORDER BY retweet_count DESC, post_id))::INTEGER AS place,
       post_id, retweet_count, author, title, sentiment
FROM compact_post_archive
WHERE cashtag IS NOT NULL AND post_day IS NOT NULL AND retweet_count > 0
QUALIFY place <= 3
